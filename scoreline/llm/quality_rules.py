"""Quality rules: repetition, and distance from what the document's language looks like.

Two histograms describe a text: its characters by class, and its most common words.  A language's
references are the average histograms of all its texts.  A text whose Jensen-Shannon distance
from either reference is large is unlike prose of that language (tables, shouting, symbol noise,
word lists) and is rejected.  Short texts, whose histograms say little, are not judged this way.
Everything is built from Spark's own functions; each text is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.session import work_dir

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Very common words of each language; the share of each is one bar of the histogram.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "with"],
    "de": ["der", "die", "und", "das", "in", "zu", "den", "von", "mit", "nicht", "ein", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "dans"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del", "las", "un", "por", "para"],
}
#: Character classes as Java patterns; all other visible characters are letters.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "punctuation": r"[.,;:!?'\"()\-]", "symbol": r"[#*$%&|<>@/\\_+=~^{}\[\]]"}


def _held(row: Column, body) -> Column:
    """``body`` over a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(row), body), 1)


def repeated_window_words(words: Column, size: int = 8) -> Column:
    """Words covered by runs of ``size`` words that stand at two or more places of the array."""
    places = F.sequence(F.lit(1), F.size(words) - (size - 1))
    prints = F.transform(places, lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) <= size, F.lit(0)).otherwise(_held(prints, lambda x: _cover(x, size)))


def _cover(prints: Column, size: int) -> Column:
    """Length covered by the windows whose fingerprint repeats in the array."""
    once = F.size(F.array_distinct(prints)) == F.size(prints)
    ranked = F.array_sort(F.transform(prints, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

    def places(r: Column) -> Column:
        same = lambda k, other: F.coalesce(F.get(r, k)["x"] == F.get(r, other)["x"], F.lit(False))
        twice = F.filter(r, lambda _, k: same(k, k - 1) | same(k, k + 1))
        return F.array_sort(F.transform(twice, lambda p: p["i"]))

    start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n"))
    total = F.aggregate(_held(ranked, places), start,
                        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(size), i - a["last"])).alias("n")),
                        lambda a: a["n"])
    return F.when(once, F.lit(0)).otherwise(total)


def _shares(counts: list[Column], total: Column) -> Column:
    """Counts as shares of ``total``, with the rest as the last bar; all 0 for a total of 0."""
    rest = total - sum(counts, F.lit(0))
    return F.array(*[F.coalesce(F.try_divide(c, total), F.lit(0.0)).cast("double") for c in (*counts, rest)])


def _common_word_shares(words: Column, group: Column) -> Column:
    """The histogram of the language's common words; other languages have one bar."""
    def bars(common: list[str]) -> Column:
        times = lambda found, word: F.size(F.filter(found, lambda w: w == word))
        return _held(F.filter(words, lambda w: w.isin(common)),
                     lambda found: _shares([times(found, word) for word in common], F.size(words)))

    out = F.array(F.lit(1.0))
    for language, common in COMMON_WORDS.items():
        out = F.when(group == language, bars(common)).otherwise(out)
    return out


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms with the same bars."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          most_chars: float = 0.25, most_words: float = 0.3, least_words: int = 50) -> DataFrame:
    """Counts and verdict of the quality rules, one row per input row.

    ``base_failed``: fewer than 20 words, or more than 30 % of them in repeated runs of 8 words.
    ``char_distance`` and ``word_distance`` compare the text with its language; beyond
    ``most_chars`` or ``most_words`` it is not ``kept``, unless it has fewer than ``least_words``
    words.  Languages without a word list, and null, share one reference for characters.  Null
    and empty texts count 0 everywhere and fail; ids only carry rows through.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    bare = F.translate(text, SPACES, "")
    group = F.when(F.col("lang").isin(list(COMMON_WORDS)), F.col("lang")).otherwise("")
    classes = [F.length("bare") - F.length(F.regexp_replace("bare", p, "")) for p in CLASSES.values()]
    measured = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .select("id", group.alias("group"), F.explode(F.array(F.struct(
            F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "").alias("words"), bare.alias("bare"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
            _held(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))).alias("t"))
        .select("id", "group", "t.*")
        .select("id", "group", F.size("words").cast("long").alias("n_words"),
                F.length("bare").cast("long").alias("word_chars"), F.col("n_symbols").cast("long"),
                F.col("n_dup_lines").cast("long"),
                repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
                _shares(classes, F.length("bare")).alias("chars"),
                _common_word_shares(F.col("words"), F.col("group")).alias("common"))
    )
    path = work_dir(docs.sparkSession, "quality")
    measured.write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)

    longest = max(map(len, COMMON_WORDS.values())) + 1
    means = lambda c, n: F.filter(F.array(*[F.avg(F.get(c, F.lit(i))) for i in range(n)]), lambda x: x.isNotNull())
    references = measured.filter(F.col("n_words") >= least_words).groupBy("group").agg(
        means("chars", len(CLASSES) + 1).alias("usual_chars"), means("common", longest).alias("usual_common"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    unlike = (F.col("char_distance") > most_chars) | (F.col("word_distance") > most_words)
    return (
        measured.join(F.broadcast(references), "group", "left")  # one row per word list and one more
        .withColumn("char_distance", _distance(F.col("chars"), F.col("usual_chars")))
        .withColumn("word_distance", _distance(F.col("common"), F.col("usual_common")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~((F.col("n_words") >= least_words) & F.coalesce(unlike, F.lit(False))))
        .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "char_distance", "word_distance")
    )
