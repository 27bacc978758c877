import pyarrow as pa
from pyspark.sql import functions as F

from pollcrew.llm.batches import to_byte_buffer
from pollcrew.llm.frames import BATCH_BYTES, BATCH_BYTES_SETTING, limit_arrow_batch_size


def test_limits_arrow_batch_size_without_truncating_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [len(to_byte_buffer(batch["text"])[0])]})

    session = spark.newSession()
    num_rows = 40
    text_bytes = BATCH_BYTES // 8
    limit_arrow_batch_size(session)
    texts_df = session.range(num_rows, numPartitions=1).select(
        F.repeat((F.col("id") % 10).cast("string"), text_bytes)
    )
    sizes = [
        row.size
        for row in texts_df.toDF("text")
        .mapInArrow(measure_batch_sizes, "size long")
        .collect()
    ]
    assert sum(sizes) == num_rows * text_bytes
    assert max(sizes) <= BATCH_BYTES + text_bytes


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1000")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "1000"
