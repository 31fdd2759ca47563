"""Every stage of the corpus pipeline on repeated and missing ids, odd texts and an empty table."""

import subprocess
import sys
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from loadstar.llm.packing import pack_documents
from tests.llm.rows import ODD, documents, prose

STAGES = dict(corpus_pipeline.STAGES)
LONG = [prose(k, 200, ("ta", "rin", "nok", "kelu", "mosa", "vi")) for k in range(6)]
#: By id: two clean texts, a copy of the first, a near copy of it, an id that a clean text and the copy share, and no id.
ROWS = [(1, LONG[0]), (2, LONG[1]), (3, LONG[0] + " "), (4, LONG[0] + " more"), (5, LONG[2]), (5, LONG[0]), (None, LONG[3]), (None, LONG[3])]


def table(spark, out_dir, rows, name="in"):
    frame = spark.createDataFrame([(k, text, "x", -1) for k, text in rows], "doc_id long, text string, kept string, n_chars int")
    frame.write.parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/{name}")


def ids(frame):
    return Counter(row["doc_id"] for row in frame.collect())


def test_copies_go_with_all_rows_of_their_id(spark, out_dir):
    docs = table(spark, out_dir, ROWS)
    # The longest original stays; id 5 goes as a whole because one of its rows is a copy.
    assert ids(STAGES["exact_copies"](spark, docs, out_dir)) == {2: 1, 3: 1, 4: 1, None: 2}


def test_one_near_copy_stays(spark, out_dir):
    docs = table(spark, out_dir, [row for row in ROWS if row[0] != 5 and row[0]])
    assert ids(STAGES["near_copies"](spark, docs, out_dir)) == {1: 1, 2: 1}


def test_redaction_keeps_every_row_and_column(spark, out_dir):
    # The address is made up for the test.
    docs = table(spark, out_dir, [*ROWS, (None, "write a@b.org"), (7, None)])
    got = STAGES["personal_data"](spark, docs, out_dir)
    assert got.columns == docs.columns and ids(got) == ids(docs)
    assert {r["text"]: r["n_chars"] for r in got.collect()}["write <email>"] == 13


def test_packing_is_the_same_whatever_is_encoded_at_once(spark, out_dir):
    docs = table(spark, out_dir, ROWS)
    few, many = (sorted(map(str, pack_documents(docs, chars_at_once=n).collect())) for n in (1, 1_000_000))
    assert few == many == sorted(map(str, STAGES["packing"](spark, docs, out_dir).collect()))


def test_redaction_does_not_load_pandas():
    """Every Python worker would hold the library in memory for the rest of the pipeline."""
    code = "import sys, loadstar.llm.personal_data; print('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.strip() == "False"


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_take_odd_and_empty_tables(spark, out_dir, name):
    odd = documents(spark, ODD).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    for k, docs in enumerate((odd, odd.limit(0))):
        docs.write.parquet(f"{out_dir}/{k}")
        got = STAGES[name](spark, spark.read.parquet(f"{out_dir}/{k}"), out_dir)
        assert got.count() <= len(ODD) * (1 + 10 * (name == "packing")) * (k == 0)
        assert name == "packing" or got.columns == docs.columns
