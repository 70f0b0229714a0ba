"""The corpus pipeline on a small table with odd rows, made up for these tests, credentials included."""

import pytest
import tokenizers

import corpus_pipeline
from ambulo.llm.jobs import WORD_TOKENIZER
from ambulo.llm.rows import tokenizer_file

SECRET = "password=hunter2hunter2"
PROSE = "the quick brown fox jumps over a lazy dog near the old river bank while seven small boats drift by under a pale evening sky"
TEXTS = [
    PROSE, PROSE, PROSE.replace(" ", "  "), PROSE + " again", f"notes on hosts {SECRET} and ports", "you stupid idiot, i will kill you", "she planted beans",
    None, None, "", " ", "word " * 20000, "ünïcödé 中文 \U0001f600",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "web", len(text or ""), 0.5, "x") for i, text in enumerate(TEXTS)]
    rows += [rows[6], (None, "a text without an id", None, None, None, None, None)]
    # columns that stages compute under the same names
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, kept string")
    docs.write.parquet(f"{root}/documents.parquet")
    docs.limit(0).write.parquet(f"{root}/none/documents.parquet")
    for path in (root, f"{root}/none"):
        spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return root


def test_stages_do_their_work_and_keep_all_columns(spark, folder):
    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        after[name] = {(row.doc_id, row.text) for row in docs.collect()}
        assert docs.count() == len(after[name]) or name == "toxicity"
    assert {i for i, _ in after["toxicity"]} == {None, *range(len(TEXTS))} - {5}
    # equal but for white space: of those the longest stays, then the smallest id
    assert {i for i, _ in after["exact dedup"]} == {None, 2, 3, 4, 6, 10, 11, 12}
    assert after["near-duplicates"] <= after["exact dedup"] and {4, 6, 11, 12} <= {i for i, _ in after["near-duplicates"]}
    texts = dict(after["secrets"])
    assert SECRET not in texts[4] and texts[4].startswith("notes on hosts ") and texts[6] == TEXTS[6]
    assert docs.where("n_chars != length(text)").isEmpty()


def test_run_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    tokens = {}
    for row in packed:
        tokens[row.doc_id] = tokens.get(row.doc_id, 0) + row.length
        assert 0 < row.length <= 4096 and row.offset + row.length <= 4096
    encode = tokenizers.Tokenizer.from_str(tokenizer_file(WORD_TOKENIZER).decode()).encode
    assert 5 not in tokens and 1 not in tokens
    assert all(tokens[i] == len(encode(TEXTS[i], add_special_tokens=False).ids) + 1 for i in (6, 11, 12))


def test_run_on_an_empty_table(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
