"""Operators keep all columns of their input, whatever their names, and take empty tables."""

from __future__ import annotations

import pytest

from eventide.llm import decontamination, mixing, near_duplicates, personal_data, quality, secrets, sharding, url_rules

NAMES = """counts text_hash base_failed kept distance centre precision cut spans basic found email ip card phone rest
looser_phone doc blob rules_version assign hex jwt code component_id root draw place shard mask host path rule verdict
patterns pattern token judged_url best size taken target source_number cell slot item_id containment quota""".split()


@pytest.fixture(scope="module")
def crowded(spark):
    """Prose with a column for each name that an operator might use itself."""
    texts = ["".join(f"w{i * j % 97} " for j in range(70)) for i in range(20)]
    rows = [(i, text, "en", f"s{i % 2}", f"http://h{i}.example.org/", *(f"{name}{i}" for name in NAMES))
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "url", *NAMES])


def items(docs):
    return docs.select(docs["doc_id"].alias("item_id"), "text").where("item_id = 3")


OPERATORS = {
    "quality": lambda docs: quality.drop_low_quality(docs),
    "near duplicates": lambda docs: near_duplicates.drop_near_duplicates(docs),
    "benchmark": lambda docs: decontamination.drop_contaminated(docs, items(docs)),
    "mixing": lambda docs: mixing.mixed_documents(docs, (5, 2, 1)),
    "personal data": lambda docs: personal_data.find_personal_data(docs),
    "secrets": lambda docs: secrets.scan_history(docs)[0],
    "addresses": lambda docs: url_rules.judge_urls(docs, url_rules.rule_table(docs.sparkSession)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_stay(crowded, name):
    result = OPERATORS[name](crowded)
    kept = [column for column in crowded.columns if column != "text" or "text" in result.columns]
    assert result.columns[:len(kept)] == kept
    assert len(set(result.columns)) == len(result.columns)
    before = {row["doc_id"]: row for row in crowded.select(kept).collect()}
    rows = result.select(kept).collect()
    assert rows and all(row == before[row["doc_id"]] for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables(crowded, name):
    assert OPERATORS[name](crowded.where("false")).collect() == []


def test_sharding_takes_any_columns(crowded):
    tree = sharding.even_tree(4)
    found = sharding.shard_of(crowded.drop("shard"), tree)
    assert found.count() == 20
    assert sharding.shard_of(crowded.drop("shard").where("false"), tree).count() == 0
