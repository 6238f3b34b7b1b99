"""Reports that reshape, label and audit the training recordings."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.models.encoder import FEATURES, Encoder
from grovecast.operators import labels, sequences
from grovecast.operators.sequences import SEQUENCE
from grovecast.operators.splitting import DEFAULT_SEED, with_role_and_fold
from grovecast.plans.sensor import data
from grovecast.sources.quarantine import OK, write_with_quarantine
from grovecast.sources.schemas import CHANNELS
from grovecast.storage import make_scratch_path


def packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the readings into one row per sequence, with an aligned array per channel."""
    return sequences.pack_readings(data.load_readings(spark, data_dir), CHANNELS)


def packed_model_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack only the channels that the model uses, without reading or shuffling the others."""
    return sequences.pack_readings(
        data.load_readings(spark, data_dir), data.MODEL_CHANNELS
    )


def packed_segments(
    spark: SparkSession, data_dir: str, length: int = data.N_STEPS
) -> DataFrame:
    """Pack at most ``length`` readings per row, to bound the row size for long recordings."""
    return sequences.pack_segments(
        data.load_readings(spark, data_dir), CHANNELS, length
    )


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject and step of the first reading in each sequence."""
    return sequences.get_first_readings(data.load_readings(spark, data_dir))


def summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per sequence and channel, as features for any recording length."""
    return sequences.summarize_channels(data.load_readings(spark, data_dir), CHANNELS)


def sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sequences cannot be encoded as a fixed-width feature vector, and why."""
    return sequences.audit_readings(
        data.load_readings(spark, data_dir), data.MODEL_CHANNELS, data.N_STEPS
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, orphaned, conflicting and invalid labels before they distort training."""
    audit = labels.audit_labels(
        data.load_readings(spark, data_dir),
        data.labels(spark, data_dir),
        SEQUENCE,
        "state",
    )
    return audit.withColumnRenamed("n_rows", "n_readings")


def _join_labels(df: DataFrame, data_dir: str) -> DataFrame:
    labels_df = data.labels(df.sparkSession, data_dir).withColumnRenamed(
        "state", "label"
    )
    return labels.attach_labels(df, labels_df, SEQUENCE)


def labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reading to all label rows of its sequence."""
    return _join_labels(data.load_readings(spark, data_dir), data_dir)


def labelled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each sequence to all of its label rows."""
    return _join_labels(sequences.owners(data.load_readings(spark, data_dir)), data_dir)


def subject_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recording counts and class balance per subject, which a split by sequence ignores."""
    readings = data.load_readings(spark, data_dir)
    n_labelled = F.count("state")
    n_positive = F.count_if(F.col("state") == 1)
    return (
        sequences.owners(readings)
        .join(
            data.get_consistent_states(data.labels(spark, data_dir)), SEQUENCE, "left"
        )
        .groupBy("subject")
        .agg(
            F.count("*").alias("n_sequences"),
            F.sum("n_readings").alias("n_readings"),
            F.try_divide(F.sum("n_readings"), F.lit(readings.count())).alias(
                "reading_share"
            ),
            n_labelled.alias("n_labelled"),
            n_positive.alias("n_positive"),
            F.try_divide(n_positive, n_labelled).alias("positive_rate"),
        )
    )


def subject_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split sequences into a holdout set and three folds, grouped by subject to avoid leakage."""
    sequence_subjects = sequences.owners(data.load_readings(spark, data_dir)).select(
        SEQUENCE, "subject"
    )
    return with_role_and_fold(sequence_subjects, "subject", seed)


def _pack_model_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.pack_fixed_width(
        data.load_readings(spark, data_dir), data.MODEL_CHANNELS, data.N_STEPS
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Build a feature vector for each complete sequence, with its label if valid.

    The vectors are written under ``output_path``. Incomplete sequences are excluded and their IDs
    are quarantined.
    """
    vectors = (
        _pack_model_channels(spark, data_dir)
        .join(
            data.get_consistent_states(data.labels(spark, data_dir)), SEQUENCE, "left"
        )
        .select(
            SEQUENCE,
            F.concat(*data.MODEL_CHANNELS).alias("features"),
            F.col("state").alias("label"),
            F.when(F.col("is_complete"), OK).otherwise("incomplete").alias("status"),
        )
    )
    output_path = output_path or make_scratch_path(spark, "sensor-vectors")
    columns = [SEQUENCE, "features", "label"]
    return write_with_quarantine(vectors, output_path, columns, [SEQUENCE]).accepted


def to_channel_vectors(packed_sequences: DataFrame) -> DataFrame:
    """Unpivot fixed-width sequences to one ML vector (``features``) per model ``channel``."""
    unpivoted = packed_sequences.unpivot(
        SEQUENCE, list(data.MODEL_CHANNELS), "channel", "steps"
    )
    return (
        Encoder(widths={"steps": data.N_STEPS}, categories={})
        .encode(unpivoted)
        .drop("steps")
    )


def channel_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each model channel of each complete sequence as an ML vector and return its values."""
    vectors = to_channel_vectors(
        _pack_model_channels(spark, data_dir).filter("is_complete")
    )
    return vectors.select(
        SEQUENCE, "channel", vector_to_array(F.col(FEATURES)).alias("entries")
    )


def upload_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's feature vector for each complete uploaded sequence."""
    uploads = data.load_uploaded_sequences(spark, data_dir)
    encoder = Encoder(
        widths=dict.fromkeys(data.MODEL_CHANNELS, data.N_STEPS), categories={}
    )
    encoded = encoder.encode(uploads.filter("is_complete"))
    return encoded.select(SEQUENCE, vector_to_array(F.col(FEATURES)).alias(FEATURES))
