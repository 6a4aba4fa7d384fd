"""License notice detection in full texts using a positional inverted index of rare words.

A first pass computes the document frequency of every template word. Each template is then indexed by its
words with the highest inverse document frequency (IDF) and their positions, using enough words that any
match must contain at least one. Each occurrence of an indexed word in a text implies a template start
position. Postings with the same start are deduplicated into one candidate, which is scored by the IDF
of the template words found in position and accepted only if all its key phrases match exactly.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.llm.arrays import lengths_to_offsets, take_rows, to_lists
from tiffin.llm.tasks import map_batches, make_text_udf, rebatch_by_bytes
from tiffin.llm.words import ALPHANUMERIC, split_words


class LicenseTemplate(NamedTuple):
    """License text to match. Braces mark required key phrases; without braces, the whole text is required."""

    label: str
    text: str


# Names of the most common licenses.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT license"),
    LicenseTemplate("apache", "Apache license"),
    LicenseTemplate("gpl", "General Public License"),
)
# Standard notices and excerpts from the license texts.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software",
    ),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the {GNU General Public License, version 2}"
    ),
    LicenseTemplate(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation {either version 2}",
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the {GNU General Public License, version 3}"
    ),
    LicenseTemplate(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation {either version 3}",
    ),
    LicenseTemplate("lgpl", "GNU {Lesser General Public License}"),
    LicenseTemplate("agpl", "GNU {Affero General Public License}"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms} with or without modification {are permitted}",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software {for any purpose}",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("cc-by", "Licensed under {CC BY 4.0}"),
    LicenseTemplate(
        "cc-by", "{Creative Commons Attribution 4.0} International License"
    ),
    LicenseTemplate("cc-by-sa", "{CC BY-SA} 4.0"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike} 4.0"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC} 4.0"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial} 4.0"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND} 4.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

_MATCH_SCHEMA = "label string, template int, start bigint, score double"
_CANDIDATE_WORDS = 1 << 20


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.6,
    slack: int = 2,
) -> DataFrame:
    """Add or replace ``n_words`` and ``licenses``, an array of all matches in ``text`` sorted by position.

    Words are runs of digits, letters and non-ASCII characters; ASCII letters match case-insensitively.
    Each match has a ``label``, a ``template`` index, a ``start`` (the word offset of its first key phrase)
    and a ``score`` (the fraction of the template's IDF found within ``slack`` words of its expected position).

    Null or empty texts have no words and no matches, and long texts are never truncated. All rows and
    other columns are preserved; duplicate rows each count toward document frequencies.
    """
    vocabulary = _words([template.text for template in templates]).distinct
    index = _TemplateIndex(templates, _compute_idf(docs, vocabulary), min_score, slack)
    scan_udf = make_text_udf(
        docs.sparkSession,
        index.scan,
        f"n_words bigint, licenses array<struct<{_MATCH_SCHEMA}>>",
    )
    scanned = docs.withColumn("licenses", scan_udf("text"))
    return scanned.withColumns(
        {name: col("licenses")[name] for name in ("n_words", "licenses")}
    )


def _words(texts: Sequence[str]):
    return split_words(pa.array(texts, pa.string()), ALPHANUMERIC)


def _to_vocabulary_ids(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a ragged array of vocabulary ids, with -1 for out-of-vocabulary words."""
    words = split_words(texts, ALPHANUMERIC)
    return (
        pc.fill_null(pc.index_in(words.distinct, vocabulary), -1).to_numpy()[
            words.index
        ],
        words.bounds,
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    vocab_size = len(vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the documents containing each word. The last entry holds the total document count."""
        doc_counts = np.zeros(vocab_size + 1, np.int64)
        for batch in rebatch_by_bytes(batches):
            word_ids, offsets = _to_vocabulary_ids(batch["text"], vocabulary)
            positions = np.flatnonzero(word_ids >= 0)
            doc_word_pairs = np.unique(
                np.searchsorted(offsets, positions, side="right") * vocab_size
                + word_ids[positions]
            )
            doc_counts += np.append(
                np.bincount(doc_word_pairs % vocab_size, minlength=vocab_size),
                batch.num_rows,
            )
        yield pa.record_batch(
            {"word": np.arange(vocab_size + 1), "documents": doc_counts}
        )

    doc_counts = np.zeros(vocab_size + 1)
    partial_counts = map_batches(
        docs.select("text"), count_documents, "word bigint, documents bigint"
    )
    for word_id, total in partial_counts.groupBy("word").sum("documents").collect():
        doc_counts[word_id] = total
    return 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))


class _TemplateIndex:
    """Positional inverted index over the rarest words of each template."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: np.ndarray,
        min_score: float,
        slack: int,
    ):
        words = _words([template.text for template in templates])
        self._vocabulary = words.distinct
        self._idf = idf
        self._min_score = min_score
        self._slack = slack
        self._labels = pa.array([template.label for template in templates])
        self._wordings = np.split(words.index, words.bounds[1:-1])
        self._key_phrases = [_key_phrases(template.text) for template in templates]

        postings = sorted(
            (template_words[position], template_id, position)
            for template_id, template_words in enumerate(self._wordings)
            for position in self._rarest_positions(template_id)
        )
        word_ids, self._posted_template, self._posted_position = np.array(postings).T
        # Append an empty posting list for out-of-vocabulary words, which have index -1.
        self._posting_bounds = lengths_to_offsets(
            np.bincount(word_ids, minlength=len(idf) + 1)
        )

    def _rarest_positions(self, template_id: int) -> set[int]:
        """Return the positions of enough rare words that any match has one, plus the first key phrase's rarest word."""
        weights = self._idf[self._wordings[template_id]]
        rarest_first = np.argsort(-weights, kind="stable")
        max_missing = np.searchsorted(
            np.cumsum(weights[rarest_first]),
            (1 - self._min_score) * weights.sum(),
            "right",
        )
        start, end = self._key_phrases[template_id][0]
        return {
            *rarest_first[: max_missing + 1].tolist(),
            start + int(np.argmax(weights[start:end])),
        }

    def scan(self, texts: pa.Array) -> pa.Array:
        word_ids, offsets = _to_vocabulary_ids(texts, self._vocabulary)
        indexed_positions = np.flatnonzero(
            (np.diff(self._posting_bounds) > 0)[word_ids]
        )
        postings, posting_offsets = take_rows(
            self._posting_bounds, word_ids[indexed_positions]
        )
        hit_positions = np.repeat(indexed_positions, np.diff(posting_offsets))
        doc_indices = np.searchsorted(offsets, hit_positions, side="right") - 1
        hits = np.column_stack(
            [
                self._posted_template[postings],
                doc_indices,
                hit_positions - self._posted_position[postings],
            ]
        )
        candidates = np.unique(hits, axis=0)

        verified = [np.empty((0, 4))]
        for template_id in np.unique(candidates[:, 0]):
            group = candidates[candidates[:, 0] == template_id]
            for chunk in np.array_split(
                group,
                len(group) * len(self._wordings[template_id]) // _CANDIDATE_WORDS + 1,
            ):
                verified.append(
                    self._verify(
                        template_id, chunk[:, 1], chunk[:, 2], word_ids, offsets
                    )
                )
        # Nearby candidates can match the same notice. Deduplicate by keeping the last in sort order, which scores highest.
        verified = np.unique(np.concatenate(verified), axis=0)
        doc_indices, starts, template_id, scores = verified[
            np.diff(verified[:, :3], axis=0, append=-1).any(axis=1)
        ].T
        template_id = template_id.astype(np.int32)
        fields = [
            self._labels.take(template_id),
            template_id,
            starts.astype(np.int64),
            scores,
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["label", "template", "start", "score"]
        )
        matches_per_doc = to_lists(
            matches, np.searchsorted(doc_indices, np.arange(len(offsets)))
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), matches_per_doc], ["n_words", "licenses"]
        )

    def _verify(
        self,
        template_id: int,
        doc_indices: np.ndarray,
        candidate_starts: np.ndarray,
        word_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the matching candidates as rows of (document index, start, template index, score)."""
        template_words = self._wordings[template_id]
        phrases = self._key_phrases[template_id]
        positions = candidate_starts[:, None] + np.arange(
            -self._slack, len(template_words) + self._slack
        )
        in_bounds = (positions >= offsets[doc_indices, None]) & (
            positions < offsets[doc_indices + 1, None]
        )
        window = np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)
        # Axes: (candidate, shift, template word).
        word_matches = (
            np.lib.stride_tricks.sliding_window_view(
                window, len(template_words), axis=1
            )
            == template_words
        )

        weights = self._idf[template_words]
        scores = 1 - ~word_matches.any(axis=1) @ weights / weights.sum()
        phrase_matches = np.stack(
            [word_matches[:, :, start:end].all(axis=2) for start, end in phrases]
        )
        accepted = (scores >= self._min_score) & phrase_matches.any(axis=2).all(axis=0)
        match_indices, shifts = np.nonzero(phrase_matches[0] & accepted[:, None])
        starts = (
            positions[match_indices, shifts]
            + phrases[0][0]
            - offsets[doc_indices[match_indices]]
        )
        return np.column_stack(
            [
                doc_indices[match_indices],
                starts,
                np.full(len(starts), template_id),
                scores[match_indices],
            ]
        )


def _key_phrases(text: str) -> list[tuple[int, int]]:
    """Return the [start, end) word offsets of each key phrase in a template."""
    offsets = _words(
        re.split("[{}]", text if "{" in text else f"{{{text}}}")
    ).bounds.tolist()
    phrases = list(zip(offsets[1:-1:2], offsets[2::2]))
    if any(start == end for start, end in phrases):
        raise ValueError(f"a key phrase has no words: {text!r}")
    return phrases
