"""Tests that the document operators preserve the caller's passthrough columns."""

import pytest
from pyspark.sql import functions as F

from pitlens.llm import columns, html_extraction
from pitlens.llm.decontamination import drop_contaminated, split_benchmark_items
from pitlens.llm.html_extraction import extract_main_text, learn_templates
from pitlens.llm.language_id import fit_language_model, identify_languages
from pitlens.llm.near_dedup import drop_near_duplicates
from pitlens.llm.quality_rules import fit_log_ratios, evaluate_quality
from pitlens.llm.sharding import SlotMap, assign_shards, with_size_and_hash
from pitlens.llm.substring_dedup import remove_repeats
from pitlens.llm.tokenization import encode, load_vocabulary
from tests.llm.texts import generate_text
from tests.support.compare import values

OPERATORS = {
    "decontamination": lambda docs: drop_contaminated(
        docs,
        split_benchmark_items(
            docs.selectExpr("doc_id AS item_id", "upper(url) AS text")
        ),
    ),
    "html_extraction": lambda docs: extract_main_text(docs, learn_templates(docs)),
    "language_id": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "near_dedup": drop_near_duplicates,
    "quality_rules": lambda docs: evaluate_quality(
        docs, fit_log_ratios(docs, docs, buckets=64)
    ),
    "sharding": lambda docs: assign_shards(
        with_size_and_hash(docs), SlotMap(1, 2, [0, 1], [])
    ),
    "substring_dedup": remove_repeats,
    "tokenization": lambda docs: encode(docs, load_vocabulary()),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_shuffle_joins_preserve_columns_of_any_name_and_type(
    docs_of, as_if_large, monkeypatch, operator
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_IDS", -1)
    monkeypatch.setattr(html_extraction, "_MAX_BROADCAST_HASHES", -1)
    texts = [generate_text(60, i) for i in range(3)]
    edge_case_cols = dict.fromkeys(
        ["_salt", "salt_0", "count", "a.b", "c`d"], ["mine"] * 3
    )
    docs = docs_of(
        texts, html=texts, lang=["en"] * 3, url=["//a.example"] * 3, **edge_case_cols
    )
    docs = docs.selectExpr(
        "*", "array(map('k', 'mine')) AS tags", "parse_json('1') AS extra"
    )
    result_df = OPERATORS[operator](docs).selectExpr(
        "_salt", "salt_0", "count", "`a.b`", "`c``d`", "tags[0].k", "int(extra)"
    )
    assert values(result_df, "*") == [(*["mine"] * 6, 1)] * 3
