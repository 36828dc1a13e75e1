from pathlib import Path

import corpus_pipeline
from ratecraft.llm.tables import read_table
from ratecraft.sources.scratch import materialize, get_shared_folder
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_every_stage_takes_effect(spark, tmp_path):
    languages = [*SYLLABLES] * 40
    texts = {
        doc_id: generate_text(doc_id, 120, languages[doc_id]) for doc_id in range(90)
    }
    clean_ids = set(range(75))
    corrupted_ids = set(range(75, 90))
    # Deliberately corrupted texts, an exact and a near duplicate, and three texts with too little content.
    texts |= {doc_id: texts[doc_id].replace(" ", "$$$ ") for doc_id in corrupted_ids}
    texts |= {
        90: texts[0],
        91: f"{texts[1]} ung",
        93: "kaki mona",
        94: None,
        95: "12 34",
    }
    rows = [
        (n, text, languages[n], "web" if n % 4 else None, None)
        for n, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in clean_ids), 0) for doc_id in range(0, 90, 2)]
    folder = write_corpus(tmp_path, {"documents": rows + rows[:3], "labels": labels})

    docs = with_conflicting_columns(
        read_table(spark, folder, "documents"), "topic", "score", "kept", "row"
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns, name
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage.append([row.doc_id for row in docs.collect()])

    assert set(ids_by_stage[0]) == set(texts) - {94, 95}
    assert set(ids_by_stage[1]) == clean_ids | {90, 91}
    assert sorted(ids_by_stage[2]) == sorted(clean_ids)
    assert set(ids_by_stage[3]) < clean_ids and 25 < len(ids_by_stage[3]) < 50
    assert sorted(ids_by_stage[4]) == sorted(ids_by_stage[3])
    assert all(row.round_trip and row.n_tokens > 120 for row in docs.collect())


def test_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, {}))
    assert result.collect() == [] and "token_ids" in result.columns


def test_removes_intermediate_tables_from_shared_folder(spark, data_dir):
    def list_tables():
        return set(Path(get_shared_folder(spark)).glob("*/table-*"))

    tables_before = list_tables()
    result = corpus_pipeline.run(spark, data_dir)
    assert len(list_tables() - tables_before) == 1
    assert result.filter("round_trip").count() == result.count() > 0
