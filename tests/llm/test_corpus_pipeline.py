"""Test the corpus pipeline on a synthetic corpus with known cases for each stage, and on the sample dataset."""

from random import Random

import pyarrow.compute as pc

import corpus_pipeline
from tests.llm.corpus import (
    LABELS_SCHEMA,
    LONG_TEXT,
    SYLLABLES,
    write_data_dir,
    generate_text,
    table,
)
from tests.support import tuples
from tiffin.llm.packing import assemble_sequences
from tiffin.sources.scratch import materialize


def write_corpus_dir(data_dir, rows, labels):
    docs = table(rows)
    docs = docs.append_column("n_chars", pc.utf8_length(docs["text"]))
    for name in ("toxicity", "lang_score", "kept", "domain", "n_tokens"):
        docs = docs.append_column(name, docs["source"])
    return write_data_dir(data_dir, documents=docs, labels=table(labels, LABELS_SCHEMA))


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = Random(0)
    texts = [
        (generate_text(rng, 80, language), language) for language in [*SYLLABLES] * 80
    ]
    # "grobnak" is a made-up word that stands in for a toxic term.
    rows = [
        (n, text + " grobnak" * (n < 60), lang, f"src{n % 2 * n % 7}")
        for n, (text, lang) in enumerate(texts)
    ]
    rows += [(300, None, "aa"), (301, ""), (302, "1234 ..."), (303, "漢字")]
    rows += [(304, LONG_TEXT, "aa", "src0"), (None, generate_text(rng, 50))]
    rows += [
        (305, rows[100][1].upper().lower()),
        (306, rows[101][1] + " ka"),
        rows[102],
    ]
    data_dir = write_corpus_dir(
        tmp_path, rows, [(n, int(n < 60)) for n in range(0, 240, 2)]
    )

    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir), name)
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in set(tuples(input_df, "doc_id"))
            - set(tuples(docs, "doc_id"))
        }
        if name != "sequence_packing":
            assert docs.columns == input_df.columns
            assert docs.exceptAll(input_df).isEmpty()
    assert dropped_ids.pop("source_mixing")
    assert dropped_ids == {
        "toxicity": set(range(60)),
        "language_id": {300, 301, 302, 303},
        "minhash_dedup": {305, 306},
        "sequence_packing": set(),
    }


def test_packs_sample_data_into_full_sequences(spark, small_data):
    packed_df = corpus_pipeline.run(spark, small_data)
    lengths = [
        len(ids) // 4
        for (ids,) in assemble_sequences(packed_df).select("ids").collect()
    ]
    assert max(lengths) == 4096 and len(lengths) <= sum(lengths) / 4096 + 2
    assert (
        400
        < packed_df.filter("piece = 0").count()
        == packed_df.select("doc_id").distinct().count()
        < 800
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_dir(tmp_path, [], [])).isEmpty()
