"""Cut texts against a regular expression over whole texts, and back."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from vigil.llm.fill_in_middle import Template, fill_in_middle, fill_in_middle_report, restored

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)
LONG = "An overlong text, with an é and a 漢 in it. " * 4000
# Made up for the test: texts that hold marks or parts of them.
TEXTS = [None, "", "a", "é", "🙂🙂", "two words", "<P", "x <P> y", "<M>", "a<b>c<P d", "\n\r\n\x00", "wordwithoutend" * 500, LONG, "two words"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(name, text, template=Template()):
    """Number of units, form, characters of prefix and middle, and the output."""
    units = UNITS.findall(text or "")
    drawn = hashlib.sha256(f"{template.seed}:{'' if name is None else name}".encode()).hexdigest()
    first, second, plain, suffix_first = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    marked = any(m in (text or "") for m in (template.prefix, template.suffix, template.middle))
    if not text or marked or plain % 100 >= 100 - template.plain_percent:
        return len(units), "plain", None, None, text or ""
    parts = [template.prefix + prefix, template.suffix + suffix]
    spm = suffix_first % 100 < template.spm_percent
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), "".join(parts[::-1] if spm else parts) + template.middle + middle


@pytest.mark.parametrize("template", [Template(), Template("[pre]", "[suf]", "[mid]", plain_percent=0, spm_percent=50, seed=7)])
def test_odd_texts(spark, template):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 3)] + [(None, "a row without an id", "x"), (5, "an id once more", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs, template).withColumn("back", restored(F.col("output"), F.col("form"), template)).collect()
    key = lambda row: tuple((v is not None, v) for v in row)
    wanted = [(i, *expected(i, text, template), text or "") for i, text, _ in rows]
    assert sorted(map(tuple, found), key=key) == sorted(wanted, key=key)


def test_every_document(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    found = fill_in_middle_report(spark, sf001).collect()
    assert len(found) == len(texts)
    for doc_id, *row in found:
        *counts, output = expected(doc_id, texts[doc_id])
        assert row == [*counts, digest(output), digest(texts[doc_id] or "")]


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("marks", [("", "b", "c"), ("ab", "bc", "x"), ("aba", "x", "y"), ("ab", "a", "x"), ("a", "a", "b")])
def test_marks_that_could_be_confused_are_refused(marks):
    with pytest.raises(ValueError):
        Template(*marks)
