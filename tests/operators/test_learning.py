import pytest
from pyspark.sql import functions as F

from rowmill.errors import LimitExceededError
from rowmill.operators.framing import framed_lines
from rowmill.operators.learning import predict_labels
from tests.support.compare import assert_rows, line, create_raw_lines_df


def test_trains_on_thousands_of_labels_within_model_size_limit(spark):
    texts = [line({f"k{n}": 1}, code=f"B{n}") for n in range(2080)]
    framed_df = framed_lines(create_raw_lines_df(spark, *texts, *texts[:20])).coalesce(
        1
    )
    labelled_df = framed_df.withColumns(
        {"label": F.col("bizCode"), "training": F.col("line_id") <= 2080}
    )
    predictions_df = predict_labels(labelled_df).select("predicted")
    assert_rows(predictions_df, *([f"B{n}"] for n in range(20)))
    with pytest.raises(LimitExceededError, match="model_bytes"):
        predict_labels(labelled_df, model_bytes=2**20)
