import pytest

from paywarden.llm.__main__ import main


@pytest.mark.parametrize(
    ("job", "column"),
    [("token-ids", "ids"), ("packed-sequences", "ids"), ("chat-texts", "text")],
)
def test_job_writes_non_empty_output(spark, small_dir, tmp_path, job, column):
    main([job, "--data-dir", small_dir, "--target", f"{tmp_path}/result"])
    values = [row[column] for row in spark.read.parquet(f"{tmp_path}/result").collect()]
    assert values and all(values)
