"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language identification"
(2016). A word in any language's vocabulary is scored by its log frequency in each language, with a penalty
where it is unseen. An out-of-vocabulary word gets the mean score of its longest n-grams seen in any language.
Each text is assigned the language with the highest total word score.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    log2,
    rank,
    struct,
)

from tiffin.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_rows,
    take_rows,
    to_lists,
    to_matrix,
)
from tiffin.llm.tasks import (
    map_batches,
    release_memory,
    make_text_udf,
    rebatch_by_bytes,
)
from tiffin.llm.wide_rows import WideRows
from tiffin.llm.words import (
    TokenizedTexts,
    iter_char_ngrams,
    split_letter_words,
    hash_words,
)
from tiffin.operators.joins import lookup_join
from tiffin.sources.scratch import materialize

UNDETERMINED = "und"
# A feature's kind is its n-gram length in characters; this value is reserved for whole words.
_WORD_FEATURE_KIND = 0
# An unseen feature scores this far below the log frequency of the rarest known feature.
_PENALTY = np.log(10)
# Entries are collected in batches because they take several times their final size until packed.
_ENTRIES_PER_BATCH = 300_000


class _FrequencyTable:
    """A sparse table of per-language log frequencies for one kind of feature."""

    def __init__(self, n_languages: int, n_entries: int):
        """Create an empty table with the smallest dtypes that can index ``n_languages`` and ``n_entries``."""
        self._features = np.empty(0, np.int64)
        self._bounds = np.zeros(1, np.min_scalar_type(-n_entries - 1))
        self._languages = np.empty(0, np.min_scalar_type(n_languages))
        self._gains = np.empty(0, np.float32)

    def extend(self, entries: pa.Table) -> None:
        """Append all entries for a set of features, whose hashes must be greater than those already stored."""
        features, languages, gains = (
            entries[name].to_numpy() for name in ("feature", "language", "gain")
        )
        order = np.lexsort((languages, features))
        features, sizes = np.unique(features, return_counts=True)
        end_offsets = len(self._gains) + lengths_to_offsets(sizes)[1:]
        self._features = np.append(self._features, features)
        self._bounds = np.append(self._bounds, end_offsets.astype(self._bounds.dtype))
        self._languages = np.append(
            self._languages, languages[order].astype(self._languages.dtype)
        )
        self._gains = np.append(self._gains, gains[order])

    def score(
        self, word_ids: np.ndarray, features: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean score of known features by language and word, and a mask of words with any known feature."""
        rows = np.searchsorted(self._features, features.view(np.int64))
        found = rows < len(self._features)
        found[found] = self._features[rows[found]] == features.view(np.int64)[found]
        word_ids, rows = word_ids[found], rows[found]
        entries, offsets = take_rows(self._bounds, rows)
        flat_indices = (
            self._languages[entries].astype(np.int64) * shape[1]
            + word_ids[offsets_to_row_indices(offsets)]
        )
        n_known = np.bincount(word_ids, minlength=shape[1])
        sums = np.bincount(
            flat_indices, self._gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        return sums / np.maximum(n_known, 1), n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    """The training languages in ascending order, with frequency tables for words, 1-grams, 2-grams and so on.

    If the model is too large to broadcast, ``frequencies`` holds only the most frequent features and ``entries``
    holds the full set. The methods of this class use only ``frequencies``; ``with_language`` uses the full set.
    """

    languages: list[str]
    frequencies: list[_FrequencyTable]
    entries: DataFrame | None = None

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return scores by language and word. A word with no known features scores 0 in every language."""
        shape = len(self.languages), len(words)
        scores, is_known = self.frequencies[_WORD_FEATURE_KIND].score(
            np.arange(len(words)), hash_words(words), shape
        )
        unseen = np.flatnonzero(~is_known)
        needs_backoff = np.ones(len(unseen), bool)
        for length, word_ids, ngrams in reversed(
            list(iter_char_ngrams(words.take(unseen), len(self.frequencies) - 1))
        ):
            mask = needs_backoff[word_ids]
            means, is_known = self.frequencies[length].score(
                word_ids[mask], ngrams[mask], (shape[0], len(unseen))
            )
            scores[:, unseen[is_known]] = means[:, is_known]
            needs_backoff &= ~is_known
        return scores

    def identify(self, texts: pa.Array) -> pa.Array:
        words = split_letter_words(texts)
        return self.decide(
            _sum_word_scores(self.word_scores(words.distinct), words),
            np.diff(words.bounds),
        )

    def decide(self, totals: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Predict each text's language from its total score per language and its word count."""
        predictions = np.full(len(word_counts), len(self.languages))
        confidence = np.zeros(len(word_counts))
        if self.languages:
            # Words in a text are far from independent, so assume evidence grows with the square root of the word count.
            logits = totals[:, word_counts > 0] / np.sqrt(word_counts[word_counts > 0])
            predictions[word_counts > 0] = logits.argmax(axis=0)
            confidence[word_counts > 0] = 1 / np.exp(logits - logits.max(axis=0)).sum(
                axis=0
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, confidence], ["lang_pred", "lang_score"]
        )


def _sum_word_scores(word_scores: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Sum the word scores by language and text."""
    sums = [
        reduce_rows(np.add, scores[words.index], words.bounds) for scores in word_scores
    ]
    return np.reshape(sums, (len(word_scores), len(words.bounds) - 1))


def train_language_model(
    examples: DataFrame, max_ngram_length: int = 4, max_entries: int = 5_000_000
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with no language or no letters.

    All words are counted, with no sampling or pruning. At most ``max_entries`` entries, about 17 bytes each, are
    broadcast and the rest are joined, so this limit does not affect the results of ``with_language``.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = split_letter_words(batch["text"])
            languages = batch["lang"].dictionary_encode()
            language_ids = np.repeat(
                languages.indices.to_numpy().astype(np.int64), np.diff(words.bounds)
            )
            pairs, counts = np.unique(
                language_ids << 32 | words.index, return_counts=True
            )
            columns = {
                "lang": languages.dictionary.take(pairs >> 32),
                "text": words.distinct.take(pairs & 0xFFFFFFFF),
            }
            yield pa.record_batch({**columns, "count": counts})

    total_count = F.sum("count").alias("count")
    labelled = examples.select(col("lang").cast("string"), "text").dropna()
    words = map_batches(labelled, count_words, "lang string, text string, count bigint")
    features = _count_features(
        words.groupBy("lang", "text").agg(total_count), "lang", max_ngram_length
    )
    counts = materialize(
        features.groupBy("lang", "length", "feature").agg(total_count), "features"
    )
    totals = counts.groupBy("lang", "length").agg(
        F.sum("count").alias("total"), F.min("count").alias("least")
    )
    totals = materialize(totals, "totals")
    languages = sorted(lang for (lang,) in totals.select("lang").distinct().collect())

    # Store scores as the gain over the unseen-feature score, so a language that lacks a feature needs no entry.
    min_frequency = F.min(col("least") / col("total")).over(
        Window.partitionBy("length")
    )
    language_id = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    ).cast("int")
    totals = totals.withColumns({"rarest": min_frequency, "language": language_id})
    frequency = (col("count") / col("total")).alias("frequency")
    gain = (
        (log(frequency) - log("rarest") + float(_PENALTY)).cast("float").alias("gain")
    )
    with_totals = lookup_join(counts, totals, ["lang", "length"], ["feature"])
    entries = with_totals.select("length", "feature", "language", gain, frequency)

    n_entries = counts.count()
    if n_entries <= max_entries:
        return LanguageModel(
            languages,
            _collect_frequency_tables(
                entries, n_entries, len(languages), max_ngram_length
            ),
        )
    top_entries = materialize(_keep_most_frequent(entries, max_entries), "commonest")
    return LanguageModel(
        languages,
        _collect_frequency_tables(
            top_entries, max_entries, len(languages), max_ngram_length
        ),
        entries,
    )


def _collect_frequency_tables(
    entries: DataFrame, max_entries: int, n_languages: int, max_ngram_length: int
) -> list[_FrequencyTable]:
    """Collect all entries to the driver in batches by feature range. Features are hashes, so the batches are balanced."""
    frequencies = [
        _FrequencyTable(n_languages, max_entries) for _ in range(max_ngram_length + 1)
    ]
    n_batches = -(-max_entries // _ENTRIES_PER_BATCH)
    for batch_index in range(n_batches):
        low, high = (
            boundary * 2**64 // n_batches - 2**63
            for boundary in (batch_index, batch_index + 1)
        )
        batch = (
            entries.filter(col("feature").between(low, high - 1))
            .drop("frequency")
            .toArrow()
        )
        for length, table in enumerate(frequencies):
            table.extend(batch.filter(pc.equal(batch["length"], length)))
        del batch
        release_memory()
    return frequencies


def _count_features(
    word_counts: DataFrame, group_column: str, max_ngram_length: int
) -> DataFrame:
    """Compute partial feature counts per ``group_column`` from the words in ``text`` and their ``count``."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in rebatch_by_bytes(batches):
            word_features = (
                _WORD_FEATURE_KIND,
                np.arange(words.num_rows),
                hash_words(words["text"]),
            )
            for length, word_ids, features in (
                word_features,
                *iter_char_ngrams(words["text"], max_ngram_length),
            ):
                occurrences = pa.table(words.drop_columns("text").take(word_ids))
                occurrences = occurrences.append_column(
                    "feature", [features.view(np.int64)]
                )
                sums = occurrences.group_by(
                    [group_column, "feature"], use_threads=False
                ).aggregate([("count", "sum")])
                sums = sums.rename_columns({"count_sum": "count"})
                yield from sums.append_column(
                    "length", [np.full(len(sums), length, np.int32)]
                ).to_batches()

    return map_batches(
        word_counts,
        count_features,
        f"{group_column} string, feature bigint, count bigint, length int",
    )


def _keep_most_frequent(entries: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` entries for the most frequent features, keeping all or none of each feature's entries."""
    bucket = floor(16 * log2(F.max("frequency"))).alias("level")
    features = materialize(
        entries.groupBy("length", "feature").agg(bucket, count("*").alias("size")),
        "levels",
    )
    bucket_sizes = (
        features.groupBy("level")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by([("level", "descending")])
    )
    top_buckets = (
        bucket_sizes["level"]
        .filter(bucket_sizes["size"].to_numpy().cumsum() <= limit)
        .to_pylist()
    )
    return entries.join(
        features.filter(col("level").isin(top_buckets)).hint("merge"),
        ["length", "feature"],
        "left_semi",
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``lang_score``, the prediction's probability among the model's languages.

    Predictions use only ``text``, without truncation. A text that is null or has no letters gets ``und`` with
    score 0, as does every text if the model has no languages. Ties, such as for an unknown script, go to the first
    language in ascending order, with the probability split evenly. All rows and other columns are preserved.
    """
    if model.entries is not None:
        rows = WideRows(docs, "texts")
        return rows.attach(
            _predict_language_by_join(rows.narrow(text=col("text")), model), "inner"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = "lang_pred string, lang_score double"
    identify_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.identify(texts),
        result_type,
    )
    predictions = docs.withColumn("lang_pred", identify_udf("text"))
    return predictions.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "lang_score")}
    )


def _predict_language_by_join(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each ``row``, scoring words in the broadcast model map-side and the rest with a join."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        replace(model, entries=None)
    )
    n_languages = len(model.languages)

    def score_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = split_letter_words(batch["text"])
            row_offsets = np.arange(batch.num_rows + 1)
            shape = (n_languages, len(words.distinct))
            hashes = hash_words(words.distinct)
            scores, is_known = broadcast_model.value.frequencies[
                _WORD_FEATURE_KIND
            ].score(np.arange(len(hashes)), hashes, shape)
            rare_positions = np.flatnonzero(~is_known[words.index])
            rare_words = to_lists(
                words.distinct.take(words.index[rare_positions]),
                np.searchsorted(rare_positions, words.bounds),
            )
            totals = to_lists(
                _sum_word_scores(scores, words).T.ravel(), row_offsets * n_languages
            )
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "n": np.diff(words.bounds),
                    "totals": totals,
                    "rest": rare_words,
                }
            )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = to_matrix(batch["totals"], np.float64, n_languages).T
            rare_scores = batch["added"].flatten()
            text_ids = np.repeat(
                np.arange(batch.num_rows),
                pc.list_value_length(batch["added"]).fill_null(0),
            )
            totals[
                rare_scores.field("language").to_numpy(), text_ids
            ] += rare_scores.field("score").to_numpy()
            predictions = broadcast_model.value.decide(totals, batch["n"].to_numpy())
            yield pa.RecordBatch.from_struct_array(predictions).append_column(
                "row", batch["row"]
            )

    schema = "row bigint, n bigint, totals array<double>, rest array<string>"
    common_scores = materialize(
        map_batches(texts, score_common_words, schema), "common"
    )
    rare_words = common_scores.select("row", explode("rest").alias("word"))
    scored = lookup_join(
        rare_words,
        _word_scores_by_join(rare_words.select("word").distinct(), model),
        ["word"],
        ["row"],
        "inner",
    )
    sums = scored.groupBy("row", "language").agg(F.sum("score").alias("score"))
    rare_scores = sums.groupBy("row").agg(
        collect_list(struct("language", "score")).alias("added")
    )
    all_scores = common_scores.drop("rest").join(
        rare_scores.hint("merge"), "row", "left"
    )
    return map_batches(
        all_scores, predict, "lang_pred string, lang_score double, row bigint"
    )


def _word_scores_by_join(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``word_scores`` against all model entries, as a ``score`` per ``word`` and ``language``, omitting zeros."""
    word_counts = words.select(
        "word", col("word").alias("text"), lit(1).cast("bigint").alias("count")
    )
    features = materialize(
        _count_features(word_counts, "word", len(model.frequencies) - 1), "asked"
    )
    gains = model.entries.groupBy("length", "feature").agg(
        collect_list(struct("language", "gain")).alias("gains")
    )
    known_features = lookup_join(
        features, gains, ["length", "feature"], ["word"], "inner", fits=False
    )

    word_window = Window.partitionBy("word")
    backoff_rank = rank().over(
        word_window.orderBy(col("length") != _WORD_FEATURE_KIND, desc("length"))
    )
    best_features = known_features.withColumn("rank", backoff_rank).filter("rank = 1")
    weighted = best_features.withColumn(
        "share", col("count") / F.sum("count").over(word_window)
    )
    by_language = weighted.select("word", "share", inline("gains")).groupBy(
        "word", "language"
    )
    return materialize(
        by_language.agg(F.sum(col("share") * col("gain")).alias("score")), "scores"
    )
