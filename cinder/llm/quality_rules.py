"""Document quality by weak supervision: rules that vote or abstain, combined by how far each can be trusted.

Rules look at symbols, repetition, word lengths and the like; each votes for or against a document, or abstains. No rule
decides alone: its threshold may be strict and hit sound documents too. Expectation-maximisation over the counts of vote
patterns estimates how often each rule votes against sound and against unsound documents, and from that each
document's probability of being sound. A rule that unsound documents pass as often as sound ones thereby loses its say.

Only built-in expressions run over the documents. Spark's driver sees one row per vote pattern, at most
3 ** len(RULES) of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.common import WORD, materialise, read, words

AGAINST, ABSTAIN, FOR = -1, 0, 1


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _windows(w: Column) -> Column:
    """The hash of each three-word window, in order."""
    return _let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - 3), lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))))


def _covered(starts: Column) -> Column:
    """How many positions three-wide windows at these ascending starts cover."""
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(starts, begin, lambda s, i: F.struct(
        (i + 3).alias("end"), (s["n"] + i + 3 - F.greatest(i, s["end"])).alias("n")), lambda s: s["n"])


def repeated_words(w: Column) -> Column:
    """Words that lie in a three-word window found twice or more, the first one included.

    Sorting brings equal windows together. To keep plain numbers, which sort fast, a window's position takes the low
    bits of its hash, as many as the text's length needs.
    """
    mask = F.call_function("shiftleft", F.lit(-1).cast("bigint"), F.ceil(F.log2(F.size(w))).cast("int"))
    mask = F.coalesce(mask, F.lit(0).cast("bigint"))

    def twice(s: Column, mask: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return x.bitwiseXOR(other).bitwiseAND(mask) == 0

        again = F.filter(s, lambda x, j: same(x, F.get(s, j + 1)) | same(x, F.get(s, j - 1)))
        return _covered(F.sort_array(F.transform(again, lambda x: x.bitwiseAND(F.bitwise_not(mask)).cast("int"))))

    def counted(hashes: Column) -> Column:
        placed = lambda m: F.sort_array(F.transform(hashes, lambda x, i: x.bitwiseAND(m).bitwiseOR(i)))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      _let(mask, lambda m: _let(placed(m), lambda s: twice(s, m))))

    return F.coalesce(F.when(F.size(w) >= 4, _let(_windows(w), counted)), F.lit(0))


def _count(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus a struct ``m`` of counts over each whole text; all are 0 for NULL and empty texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = F.regexp_replace(text, r"[\p{L}\p{M}\p{N}\s]+", "")
    worded = docs.select("*", text.alias("_text"), words(text).alias("_words"), marks.alias("_marks"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD))
    long = lambda c, name: c.cast("bigint").alias(name)
    m = F.struct(
        long(F.size("_words"), "n_words"),
        long(F.length(F.array_join("_words", "")), "word_chars"),
        long(_count("_marks", "#*$%&|<>"), "n_symbols"),
        long(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), "n_dup_lines"),
        long(repeated_words(F.col("_words")), "n_repeat_words"),
        long(F.length("_marks"), "n_marks"),
        long(_count("_marks", "!?"), "n_shouts"))
    return worded.select(*docs.columns, m.alias("m"))


#: By rule: when it votes against a document, and when in favour; else it abstains.
RULES = {
    "symbols": ("m.n_symbols > 0.1 * m.n_words", "m.n_symbols <= 0.02 * m.n_words"),
    "marks": ("m.n_marks > 0.25 * m.n_words", "m.n_marks <= 0.2 * m.n_words"),
    "shouts": ("m.n_shouts > 0.1 * m.n_words", "m.n_shouts <= 0.02 * m.n_words"),
    "repeats": ("m.n_repeat_words > 0.1 * m.n_words", "m.n_repeat_words <= 0.02 * m.n_words"),
    "lines": ("m.n_dup_lines > 0.03 * m.n_words", "m.n_dup_lines = 0"),
    "lengths": ("m.word_chars NOT BETWEEN 3 * m.n_words AND 7 * m.n_words",
                "m.word_chars BETWEEN 4 * m.n_words AND 6 * m.n_words"),
}
#: What is assumed before any votes are seen: the share of sound documents, and how often a vote on a sound or an
#: unsound one is against it. The assumption weighs as much as BELIEF times all documents, so that a table without
#: unsound documents isn't split in two.
SOUND, AGAINST_SOUND, AGAINST_UNSOUND, BELIEF = 0.8, 0.05, 0.5, 0.1


def votes(rules: dict[str, tuple[str, str]]) -> Column:
    """The votes of all rules on a row with measures, in order."""
    return F.array(*[F.when(F.expr(against), AGAINST).when(F.expr(favour), FOR).otherwise(ABSTAIN)
                     for against, favour in rules.values()])


def sound_probabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability of being sound for each vote pattern, from how many documents have it.

    Expectation-maximisation: the present probabilities tell how often each rule votes against sound and unsound
    documents, and these rates give the next probabilities. An abstention says nothing.
    """
    belief = BELIEF * sum(n for _, n in patterns)
    share, rates = SOUND, [(AGAINST_SOUND, AGAINST_UNSOUND)] * max((len(v) for v, _ in patterns), default=0)
    sound: dict[tuple[int, ...], float] = {}
    for _ in range(rounds if patterns else 0):
        for v, _ in patterns:
            odds = math.log(share / (1 - share)) + sum(
                math.log(s / u) if x == AGAINST else math.log((1 - s) / (1 - u))
                for x, (s, u) in zip(v, rates) if x != ABSTAIN)
            sound[v] = 1 / (1 + math.exp(-odds))

        def rate(j: int, weight, assumed: float) -> float:
            cast = [(n * weight(v), v[j] == AGAINST) for v, n in patterns if v[j] != ABSTAIN]
            return (belief * assumed + sum(w for w, no in cast if no)) / (belief + sum(w for w, _ in cast))

        rates = [(rate(j, lambda v: sound[v], AGAINST_SOUND), rate(j, lambda v: 1 - sound[v], AGAINST_UNSOUND))
                 for j in range(len(rates))]
        share = (belief * SOUND + sum(n * sound[v] for v, n in patterns)) / (belief * (1 + 1 / BELIEF))
    return sound


def judge(docs: DataFrame, rules: dict[str, tuple[str, str]] = RULES, text_col: str = "text",
          keep_cols: list[str] | None = None) -> DataFrame:
    """Columns of ``docs`` (all, or ``keep_cols``) plus the measures ``m``, ``p_sound``, ``base_failed`` and ``kept``.

    A text of under 50 words, or with over half of its words in repeated three-word windows, fails at the base; NULL
    and empty texts do. Others are kept when they are more likely sound than not. Repeated rows count each.
    """
    kept_cols = docs.columns if keep_cols is None else keep_cols
    measured = materialise(measures(docs, text_col).select(*kept_cols, "m").withColumn("_votes", votes(rules)))
    counted = [(tuple(r[0]), r[1]) for r in measured.groupBy("_votes").agg(F.count(F.lit(1))).collect()]
    known = sorted(sound_probabilities(counted).items())
    p = F.lit(1.0)
    if known:
        # A lookup table with one entry per vote pattern.
        digits = lambda v: sum((x + 1) * 3 ** j for j, x in enumerate(v))
        code = sum(((F.get("_votes", F.lit(j)) + 1) * 3 ** j for j in range(len(rules))), F.lit(0))
        table = {digits(v): x for v, x in known}
        p = F.get(F.array(*[F.lit(table.get(i)).cast("double") for i in range(3 ** len(rules))]), code)
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    return (measured.withColumn("p_sound", p).withColumn("base_failed", failed).drop("_votes")
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_sound") >= 0.5)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, probability of being sound and verdict for every document."""
    judged = judge(read(spark, tables_dir, "documents"), keep_cols=["doc_id"])
    return judged.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         "base_failed", "kept", "p_sound")
