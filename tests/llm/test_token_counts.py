import pytest

from pyspark.sql import functions as F

from tallyhub.llm.token_counts import commit_changes, token_totals


@pytest.fixture(scope="module")
def vocabularies(tokenizer_dir):
    out = {}
    for name in ("byte_bpe_50k", "byte_bpe_multi_50k"):
        with open(f"{tokenizer_dir}/{name}.tiktoken", "rb") as f:
            out[name] = f.read()
    return out


def totals(spark, folder):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in token_totals(spark, folder).collect()}


def test_deltas_equal_a_full_count(spark, documents, vocabularies, scratch):
    first = documents(["one two", "three", None, "same", "same"]).withColumn("sign", F.lit(1))
    changes = documents(["one two", "three", "three and four"]).withColumn("sign", F.when(F.col("doc_id") < 2, -1).otherwise(1))
    after = documents([None, "same", "same", "three and four"]).withColumn("sign", F.lit(1))
    a, b = f"{scratch}/a", f"{scratch}/b"
    commit_changes(first, a, "1", vocabularies)
    commit_changes(changes, a, "2", vocabularies)
    commit_changes(changes, a, "2", vocabularies)  # committed again after a lost answer
    commit_changes(first.limit(0), a, "3", vocabularies)
    commit_changes(after, b, "1", vocabularies)
    assert totals(spark, a) == totals(spark, b)
    assert {k[2] for k in totals(spark, a)} == set(vocabularies)
    assert {v[0] for v in totals(spark, a).values()} == {4}


def test_deleting_everything_leaves_nothing(spark, documents, vocabularies, scratch):
    docs = documents(["a b", "c"]).withColumn("source", F.lit(None).cast("string"))
    commit_changes(docs.withColumn("sign", F.lit(1)), f"{scratch}/t", "1", vocabularies)
    assert set(totals(spark, f"{scratch}/t")) == {(None, "en", name) for name in vocabularies}
    commit_changes(docs.withColumn("sign", F.lit(-1)), f"{scratch}/t", "2", vocabularies)
    assert totals(spark, f"{scratch}/t") == {}
