"""Test that the packed output reflects every stage and preserves clean documents."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import random_words, table

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, documents, labels):
    rows = [
        (doc_id, text, "xx", None, text and len(text) or 0)
        for doc_id, text in documents
    ]
    table(spark, rows, CORPUS_SCHEMA).write.parquet(str(folder / "documents.parquet"))
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input documents as an Arrow table."""
    inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: inputs.append(docs.toArrow()) or stage(
            spark, docs, sf_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return inputs


def test_pipeline_filters_deduplicates_and_packs(
    spark, tmp_path, library_ids, stage_inputs
):
    rng = random.Random(0)

    def random_text(num_words):
        return " ".join(random_words(rng, num_words))

    # The insult is synthetic test data.
    clean_docs = {n: random_text(120) for n in range(60)} | {
        None: random_text(30),
        60: random_text(30_000),
    }
    toxic_docs = {
        n: f"{random_text(30)} dunderhead {random_text(30)}" for n in range(100, 140)
    }
    unique_text = random_text(80)
    passage = " ".join(clean_docs[1].split()[20:80])
    dirty_docs = [
        (200, None),
        (201, ""),
        (202, "1 2 3"),
        (0, clean_docs[0]),
        (203, f"{clean_docs[0]} more"),
    ]
    dirty_docs += [(204, f"{passage} {unique_text}"), (205, passage)]
    labels = [(n, int(n in toxic_docs)) for n in (*clean_docs, *toxic_docs)] + [
        (0, None)
    ]
    folder = write_corpus(
        spark, tmp_path, [*clean_docs.items(), *toxic_docs.items(), *dirty_docs], labels
    )

    packed_ids = {}
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        packed_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected_docs = clean_docs | {204: unique_text}
    assert packed_ids == {
        n: [*library_ids(text), 0] for n, text in expected_docs.items()
    }
    assert [len(docs) for docs in stage_inputs] == [109, 69, 66, 64, 63]
    assert all(docs.schema == stage_inputs[0].schema for docs in stage_inputs)
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_inputs[-1].to_pylist()
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
