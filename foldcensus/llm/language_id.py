"""Compression-based language identification.

Each language is modelled by a Zstandard dictionary built from the word counts of all its texts. A
document is assigned the language whose dictionary compresses it best, and is rejected if the margin
over the runner-up is too small.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from foldcensus.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from foldcensus.llm.batches import make_arrow_udf
from foldcensus.llm.documents import materialize_keys
from foldcensus.tasks import broadcast

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_DICTIONARY_BYTES = 256_000
_EXCERPT_CHARACTERS = 256
# Tokens too long to be words, as in scripts without spaces, are split into three-character chunks.
_WORD = r"(?<!\S)\S{1,32}+(?!\S)|\S{1,3}"
# A word this many times as frequent in another language is assumed to be quoted or mislabelled.
_FOREIGN_RATIO = 10
# Compress in frames of this size, or matches within a long text would outweigh dictionary matches.
_FRAME_BYTES = 1024
# Pad frames because Zstandard skips match finding in tiny frames and in any frame's last bytes.
_PADDING = bytes(32)
_SIGNS = bytes(
    byte for byte in range(128) if not (chr(byte).isalpha() or chr(byte).isspace())
)
_BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_VERDICT = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def learn_dictionaries(
    labelled_docs: DataFrame,
    texts_per_language: int | None = None,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary of up to 256 kB per ``lang`` from the most frequent words in all its texts.

    For a quick trial, set ``texts_per_language`` to use short excerpts of that many texts instead.

    The result is independent of row order and duplicates. Rows with a null language or no letters
    are ignored. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select("lang", "text", xxhash64("text").alias("draw"))
    text_hashes = checkpoint_to_parquet(
        valid_docs.groupBy("lang", "draw").agg(count("*").alias("copies"))
    )
    lang_counts, n_languages = checkpoint_with_metrics(
        text_hashes.groupBy("lang").count(), count("*")
    )
    if n_languages > max_languages:
        raise ValueError(
            f"Found {n_languages} languages, but expected at most {max_languages}."
        )
    if texts_per_language is None:
        duplicate_keys = materialize_keys(text_hashes.filter(col("copies") > 1))
        contents = _select_top_words(
            _count_words(valid_docs.join(duplicate_keys, ["lang", "draw"], "left"))
        )
    else:
        contents = _sample_excerpts(
            valid_docs, text_hashes, lang_counts, texts_per_language
        )
    contents = contents.toArrow()
    return dict(zip(contents["lang"].to_pylist(), _normalise_texts(contents["text"])))


def _count_words(docs: DataFrame) -> DataFrame:
    """Count each ``word`` per ``lang``, dividing by ``copies`` so duplicate texts count once."""
    strip_chars = "".join(rf"\x{byte:02x}" for byte in _SIGNS)
    cleaned_text = regexp_replace(lower("text"), f"[{strip_chars}]", "")
    word = explode(regexp_extract_all(cleaned_text, lit(_WORD), 0)).alias("word")
    counts = (
        docs.select("lang", word, "copies").groupBy("lang", "word", "copies").count()
    )
    deduplicated_count = ceil(col("count") / coalesce("copies", lit(1)))
    return checkpoint_to_parquet(
        counts.groupBy("lang", "word").agg(F.sum(deduplicated_count).alias("count"))
    )


def _select_top_words(counts: DataFrame) -> DataFrame:
    """Concatenate each language's top words as ``text``, best last, where matches are cheapest."""
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    frequency = col("count") / col("total")
    is_foreign = frequency * _FOREIGN_RATIO < F.max(frequency).over(
        Window.partitionBy("word")
    )
    words = counts.join(F.broadcast(totals), "lang").withColumn(
        "is_foreign", is_foreign
    )
    word_bytes = octet_length("word") + 1
    word_hash = xxhash64("word")
    # Ranking in progressively fewer buckets is exact and spreads a large vocabulary across tasks.
    for n_buckets in (256, 16, 1):
        bucket_window = Window.partitionBy("lang", pmod(word_hash, lit(n_buckets)))
        rank_window = bucket_window.orderBy(
            "is_foreign", desc("count"), word_hash, "word"
        )
        words = words.withColumn("end", F.sum(word_bytes).over(rank_window))
        words = words.filter(col("end") - word_bytes < _DICTIONARY_BYTES)
    words = words.filter(col("end") <= _DICTIONARY_BYTES)
    entries = sort_array(collect_list(struct("end", "word")), asc=False)
    return words.groupBy("lang").agg(array_join(entries["word"], " ").alias("text"))


def _sample_excerpts(
    docs: DataFrame,
    text_hashes: DataFrame,
    lang_counts: DataFrame,
    texts_per_language: int,
) -> DataFrame:
    """Concatenate each language's excerpts as ``text``, sampling texts and offsets by hash."""
    # Prefilter to about twice the sample size so a large language is not sorted in a single task.
    is_candidate = pmod("draw", "count") < 2 * texts_per_language
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_keys = (
        text_hashes.join(F.broadcast(lang_counts), "lang")
        .filter(is_candidate)
        .withColumn("place", row_number)
    )
    sampled_keys = checkpoint_to_parquet(
        sampled_keys.filter(col("place") <= texts_per_language)
    )
    n_starts = greatest(length("text") - _EXCERPT_CHARACTERS, lit(1))
    excerpt = substring(
        "text", pmod("draw", n_starts).cast("int") + 1, _EXCERPT_CHARACTERS
    )
    sample = docs.join(F.broadcast(sampled_keys), ["lang", "draw"]).select(
        "lang", struct("draw", excerpt.alias("text")).alias("excerpt")
    )
    concatenated = array_join(array_sort(collect_set("excerpt"))["text"], " ")
    return sample.groupBy("lang").agg(concatenated.alias("text"))


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on each row's full text.

    The score is the margin: the best language's relative reduction in compressed size over the
    runner-up, or 1 if there is only one language. Rows scoring below ``min_margin`` are rejected.
    Ties score 0 and resolve to the language that sorts first. Null texts and texts with no letters
    are labelled ``und``, score 0 and are rejected. If ``dictionaries`` is empty, all other texts
    are also ``und`` but are not rejected, as there is no basis for rejecting them. Empty input
    returns an empty result.
    """
    classifier = broadcast(docs.sparkSession, _Classifier(dictionaries, min_margin))

    def predict(texts: pa.Array) -> pa.Array:
        return classifier.value.verdicts(texts)

    predict_udf = make_arrow_udf(
        predict, "STRUCT<lang_pred STRING, score DOUBLE, rejected BOOLEAN>"
    )
    predictions = docs.withColumn("lang_pred", predict_udf("text"))
    return predictions.withColumns(
        {name: col("lang_pred")[name] for name in _VERDICT.names}
    )


def drop_rejected(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows rejected by :func:`identify_languages`."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), dictionaries, min_margin
    )
    return predictions.filter(~col("rejected")).select("row.*")


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase, strip ASCII digits and punctuation, and mix each byte with the previous one.

    Mixing preserves matches but makes literals (unmatched bytes) more expensive to encode. In a
    small alphabet, literals would otherwise be cheaper than matches, so a dictionary with no
    matches would compress best.
    """
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).fill_null(b"").to_pylist()
    cleaned_texts = (
        np.frombuffer(b" %b " % text.translate(_BLANKS, _SIGNS), "u1")
        for text in lowercased
    )
    return [(text[1:] + 37 * text[:-1]).tobytes() for text in cleaned_texts]


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._dictionaries = dict(dictionaries)
        self._min_margin = min_margin

    def verdicts(self, texts: pa.Array) -> pa.Array:
        has_letter = regex.compile(r"\p{L}").search
        predictions = [
            (
                self._verdict(normalised)
                if has_letter(text or "")
                else (UNDETERMINED, 0.0, True)
            )
            for text, normalised in zip(texts.to_pylist(), _normalise_texts(texts))
        ]
        return pa.array(predictions, _VERDICT)

    def _verdict(self, text: bytes) -> tuple[str, float, bool]:
        if not self._dictionaries:
            return UNDETERMINED, 0.0, False
        offsets = range(0, len(text), _FRAME_BYTES)
        frames = [text[offset : offset + _FRAME_BYTES] + _PADDING for offset in offsets]
        (best_size, language), *alternatives = sorted(
            (sum(len(compressor.compress(frame)) for frame in frames), language)
            for language, compressor in self._compressors.items()
        )
        margin = 1 - best_size / alternatives[0][0] if alternatives else 1.0
        return language, margin, margin < self._min_margin

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        # Allow syllable-length matches so out-of-vocabulary words still help identify the language.
        params = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=4,
            search_log=3,
            window_log=19,
            hash_log=17,
            chain_log=17,
            write_content_size=False,
        )
        return {
            language: zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    content, zstandard.DICT_TYPE_RAWCONTENT
                ),
                compression_params=params,
            )
            for language, content in self._dictionaries.items()
        }
