"""Files: CSV export and read-back, and landed CSV files read as lines that
the landed-file cleaner accepts just as it accepts the landed-lines table."""

import os

from tests.conftest import data_dir
from tripwire.sources import files, outputs


def test_csv_export_round_trip(spark, scratch_dir):
    cases = spark.read.parquet(data_dir("sf0.01") + "/labelled_cases.parquet")
    path = os.path.join(scratch_dir, "cases")
    outputs.write_csv(cases, path)
    back = files.read_csv(spark, path, schema=cases.schema)
    assert sorted(back.collect()) == sorted(cases.collect())
    inferred = files.read_csv(spark, path)
    assert inferred.count() == cases.count()


def test_text_survives_csv(spark, scratch_dir):
    texts = ["  blanks  ", 'a "quoted", text', "", None, "two\nlines", "\ttab", '"', "back\\slash\\"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    path = os.path.join(scratch_dir, "texts")
    outputs.write_csv(df, path)
    back = spark.read.schema(df.schema).options(**outputs.KEEP_TEXT, multiLine=True, nullValue="\\N").csv(path)
    assert [r["text"] for r in back.orderBy("id").collect()] == texts
