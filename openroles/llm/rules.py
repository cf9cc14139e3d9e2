"""Rule-based quality checks compiled into one Spark projection.

A table of thresholds over document ratios (length, symbols, stop words,
lines, repetition) becomes plain column expressions, so every text is judged
inside the JVM. No row leaves its task and nothing is shuffled.

Edge cases: a NULL text counts as empty, and an empty text has zero words and
fails the shortest length. Very long texts are measured whole. Stop words are
asked only of texts long enough to have one, in a language they are listed for.
Besides the id and the text only the language is read, if there is one, so the
names of other columns cannot clash.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was with as on by at are this from or an be not have which "
    "der die das und ist nicht von mit den ein eine zu auf für dem im sich des als "
    "le la les et est une un des du que qui dans pour pas sur par au avec "
    "el los las y es en de por con para se no una del al lo como"
).split()
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; an open end is None.

    Texts of fewer than ``least_words`` words pass, and so do those in other
    languages than the stop words' if the rule is ``for_listed_languages``.
    """

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    least_words: int = 0
    for_listed_languages: bool = False


#: Every document must pass these.
BASE_RULES = (
    Rule("enough_words", "n_words", low=10),
    Rule("little_repetition", "repeat_ratio", high=0.2),
)

#: Further thresholds, set wide so that ordinary prose passes.
RULES = (
    Rule("word_length", "mean_word_length", low=2, high=16),
    Rule("few_symbols", "symbol_ratio", high=1.0),
    Rule("few_shouted_words", "exclaimed_ratio", high=0.5),
    Rule("some_stop_words", "stop_word_ratio", low=0.01, least_words=50, for_listed_languages=True),
    Rule("few_duplicate_lines", "duplicate_line_ratio", high=0.5),
)


def _listed_language(docs: DataFrame, lang_col: str) -> Column:
    """Whether the stop words cover a document's language; taken for granted if no column names it."""
    if lang_col not in docs.columns:
        return F.lit(True)
    code = F.lower(F.substring_index(F.translate(F.col(lang_col).cast("string"), "_", "-"), "-", 1))
    return F.coalesce(code.isin(*STOP_WORD_LANGUAGES), F.lit(False))


def measure_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Counts and ratios of every whole text: one row per input row.

    ``n_repeat_words`` counts the words that stand in a five-word window found
    twice or more in the text, the first occurrence included. Windows are
    compared by their 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), _listed_language(docs, lang_col).alias("listed_language"))
    rows = rows.withColumn("trimmed", F.trim(F.col("text"), F.lit(WHITE_SPACE)))
    rows = rows.select(
        "id",
        "listed_language",
        F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.when(F.col("trimmed") == "", F.array().cast("array<string>"))
        .otherwise(F.split("trimmed", "[ \\t-\\r]+"))
        .alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
    )
    # Each array gets its own projection and is read several times by the next one,
    # which keeps Spark from computing it again for every element.
    rows = rows.withColumn("n_words", F.size("words").cast("long")).withColumn(
        "windows",
        F.when(
            F.size("words") >= WINDOW_WORDS,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS),
                lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)]),
            ),
        ),
    )
    stop = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})
    rows = rows.select(
        "id", "listed_language", "word_chars", "n_symbols", "n_words",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(stop))).cast("long").alias("n_stop_words"),
        F.size(F.filter("words", lambda w: w.endswith("!"))).cast("long").alias("n_exclaimed"),
        # Most texts repeat no window; only the others are sorted.
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("sorted"),
    )
    repeated = F.filter(
        "sorted",
        lambda x, i: F.coalesce(x["h"] == F.get("sorted", i - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("sorted", i + 1)["h"], F.lit(False)),
    )
    rows = rows.withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    # A repeated window covers five words, or fewer where the next one begins.
    covered = F.transform(
        "starts",
        lambda s, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW_WORDS))),
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda acc, x: acc + x)
    rows = rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("sorted", "starts")

    def ratio(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    measures = {
        **{c: F.col(c) for c in ("listed_language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")},
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "exclaimed_ratio": ratio("n_exclaimed", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeat_ratio": ratio("n_repeat_words", "n_words"),
    }
    # Spark moves a filter below projections by writing their expressions into it, which would measure each text many
    # times. It never does so past a projection that names the partition.
    here = F.spark_partition_id() >= 0
    return rows.select(F.col("id").alias(id_col), *[F.when(here, m).alias(name) for name, m in measures.items()])


def passes(rule: Rule) -> Column:
    """The rule as a condition on its measure."""
    ends = []
    if rule.low is not None:
        ends.append(F.col(rule.measure) >= rule.low)
    if rule.high is not None:
        ends.append(F.col(rule.measure) <= rule.high)
    passed = reduce(lambda a, b: a & b, ends, F.lit(True))
    if rule.least_words:
        passed |= F.col("n_words") < rule.least_words
    if rule.for_listed_languages:
        passed |= ~F.col("listed_language")
    return passed


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    base: tuple[Rule, ...] = BASE_RULES,
    rules: tuple[Rule, ...] = RULES,
    lang_col: str = "lang",
) -> DataFrame:
    """The measures of every document, the names of the rules it broke, and whether it is kept."""
    rows = measure_texts(docs, id_col, text_col, lang_col)
    broken = F.filter(F.array(*[F.when(~passes(r), F.lit(r.name)) for r in (*base, *rules)]), lambda x: x.isNotNull())
    return rows.withColumns(
        {
            "base_failed": ~reduce(lambda a, b: a & b, [passes(r) for r in base], F.lit(True)),
            "kept": reduce(lambda a, b: a & b, [passes(r) for r in (*base, *rules)], F.lit(True)),
            "broken_rules": broken,
        }
    )
