"""Schemas for all input tables, with columns in file order."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CHANNELS = tuple(f"sensor_{index:02d}" for index in range(13))


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


TRAFFIC_TRAIN = _schema(
    row_id=LongType(),
    time=StringType(),
    x=IntegerType(),
    y=IntegerType(),
    direction=StringType(),
    congestion=IntegerType(),
)
TRAFFIC_SCORE = TRAFFIC_TRAIN[:-1]

RETAIL_TRAIN = _schema(
    row_id=LongType(),
    date=StringType(),
    country=StringType(),
    store=StringType(),
    product=StringType(),
    num_sold=IntegerType(),
)
RETAIL_SCORE = RETAIL_TRAIN[:-1]

SENSOR_READINGS = _schema(
    sequence=LongType(),
    subject=LongType(),
    step=IntegerType(),
    **dict.fromkeys(CHANNELS, DoubleType()),
)
SENSOR_LABELS = _schema(sequence=LongType(), state=IntegerType())
SENSOR_LINES = _schema(line_id=LongType(), file_name=StringType(), line=StringType())

TABLES = {
    "traffic_train": TRAFFIC_TRAIN,
    "traffic_score": TRAFFIC_SCORE,
    "retail_train": RETAIL_TRAIN,
    "retail_score": RETAIL_SCORE,
    "sensor_train": SENSOR_READINGS,
    "sensor_labels": SENSOR_LABELS,
    "sensor_score_lines": SENSOR_LINES,
}
