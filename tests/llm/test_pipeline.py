import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import random_text, with_colliding_columns
from tests.support.tables import assert_rows, frame, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_docs(spark, data_dir, rows):
    docs_df = with_colliding_columns(frame(spark, SCHEMA, rows))
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    return docs_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean_rows = [(n, random_text(rng, 200), "aa", "big", None) for n in range(20)]
    clean_rows += [
        (n, random_text(rng, 200, "sch ei ung ber zu"), "bb", None, None)
        for n in range(20, 24)
    ]
    clean_rows.append((24, random_text(rng, 3000), None, "big", None))
    dirty_texts = {
        100: None,
        101: "",
        102: "1 2 3",
        103: clean_rows[0][1].replace(" ", "", 1),
        104: clean_rows[1][1] + " kalo",
    }
    docs_df = write_docs(
        spark,
        tmp_path,
        [
            *clean_rows,
            clean_rows[2],
            *((n, text, "aa", "big", None) for n, text in dirty_texts.items()),
        ],
    )
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda _: str(tmp_path))

    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    outputs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.columns == docs_df.columns
        and set(collect_rows(output)) <= set(collect_rows(docs_df))
        for output in outputs
    )
    identified, exact_deduped, near_deduped, mixed = (
        Counter(row[0] for row in collect_rows(output)) for output in outputs
    )
    assert identified == Counter([*range(25), 2, 103, 104])
    assert exact_deduped == Counter([*range(25), 104])
    assert near_deduped == Counter(range(25))
    assert [mixed[n] for n in range(20, 24)] == [3] * 4
    assert len(mixed) < len(near_deduped)
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"), [(n,) for n in mixed.elements()]
    )


def test_language_filter_keeps_shared_word_and_drops_unseen_script(spark):
    rng = random.Random(2)
    syllables = {"aa": "ka lo mi", "bb": "sch ei ung ber zu", "cc": "ti ra po"}
    rows = [
        (n, f"de {random_text(rng, 80, syllables[lang])}", lang)
        for n, lang in enumerate([*syllables] * 8)
    ]
    rows += [(100, "De.", None), (101, random_text(rng, 500, "жи ла но ть"), None)]
    docs_df = frame(spark, "doc_id long, text string, lang string", rows)
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, "")
    assert_rows(filtered_df, rows[:-1])


def test_language_filter_without_labels_drops_only_documents_with_no_letters(spark):
    docs_df = frame(
        spark,
        SCHEMA,
        [(1, "text", None, None, None), (2, "42", None, None, None), (3, *[None] * 4)],
    )
    assert_rows(
        corpus_pipeline.keep_identified_languages(spark, docs_df, "").select("doc_id"),
        [(1,)],
    )


def test_downstream_stages_handle_nulls_in_every_column(spark):
    rows = [
        (1, None, None, None, None),
        (2, "", None, None, None),
        (None, "no id", None, None, None),
    ]
    docs_df = with_colliding_columns(frame(spark, SCHEMA, rows))
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[1:], [[1, None], [1, 2, None], [None], [1, 2, None]]
    ):
        assert_rows(
            stage(spark, docs_df, "").select("doc_id"),
            [(doc_id,) for doc_id in expected_ids],
        )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_docs(spark, tmp_path, [])
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
