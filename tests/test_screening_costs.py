"""Query plan efficiency tests for channel screening and sequence packing on synthetic readings."""

from grovecast.operators.sequences import pack_fixed_width
from grovecast.plans.sensor import channels
from tests.support import plan_of


def test_complete_sequence_filter_deduplicates_only_once(spark):
    steps = {1: [2, 0, 1], 2: [0, 1, 1, 2], 3: [0, 1, 1], 4: [0, 1], 5: [0, 1, 2, 3]}
    rows = [
        (sequence, 7, step, step / 2) for sequence in steps for step in steps[sequence]
    ]
    readings_df = spark.createDataFrame(
        rows, "sequence int, subject int, step int, level double"
    )
    complete_df = (
        pack_fixed_width(readings_df, ["level"], 3)
        .filter("is_complete")
        .select("sequence", "level")
    )
    assert plan_of(complete_df).count("lambdafunction") == 1
    assert dict(complete_df.collect()) == {1: [0, 0.5, 1], 2: [0, 0.5, 1]}


def test_channel_screening_does_not_broadcast_labels(spark, awkward_dir):
    assert "Broadcast" not in plan_of(channels.label_correlation(spark, awkward_dir))
