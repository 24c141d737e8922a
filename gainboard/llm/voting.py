"""Quality rules whose votes are weighed by how often each rule turns out to be right."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, functions as F

from gainboard.llm.storage import keep

BLANK = r"[\x20\x09-\x0D]"
# A text with fewer words, or with more than this share of its words in repeated windows, fails outright.
LEAST_WORDS, MOST_REPEATED = 50, 0.5

# Each rule takes one figure of a text. From the second bound on it votes
# against the text. The absence of one defect says little about others, so only
# the share of letters also speaks for a text, up to the first bound.
RULES = {
    "few_letters": (0.05, 0.1),
    "signs": (None, 0.1),
    "repeated_words": (None, 0.2),
    "repeated_lines": (None, 0.3),
    "capitals": (None, 0.2),
    "word_length": (None, 4.0),
}
# Votes that every rule is taken to have cast before the first text, right and wrong ones.
PRIOR_RIGHT, PRIOR_WRONG = 8.0, 2.0


def _next_to_equal(items: str, key) -> Column:
    """The items of a sorted array column whose key equals that of the item before or after."""
    def shared(item: Column, i: Column) -> Column:
        same = [F.coalesce(key(F.get(items, i + step)) == key(item), F.lit(False)) for step in (-1, 1)]
        return same[0] | same[1]
    return F.filter(items, shared)


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in windows of three that occur twice or more in ``words``.

    Windows are compared by 64-bit hashes within one text. Most occur once: a
    first sort, of plain numbers that hold a hash's upper part and the place,
    leaves those out, and a second one compares the whole hashes of the rest.
    Each repeated window then counts the words up to the next one, three at most.
    """
    def window(at: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*[F.get("words", (at + i).cast("int")) for i in range(3)]), 2)

    def upper(packed: Column) -> Column:
        return packed - packed % F.col("n_words")
    places = F.when(F.col("n_words") >= 3, F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_words") - 3, F.lit(0))))
    docs = docs.withColumn("_packed", F.sort_array(F.coalesce(
        F.transform(places, lambda at: upper(window(at)) + at), F.array().cast("array<bigint>"))))
    docs = docs.withColumn("_maybe", F.sort_array(F.transform(_next_to_equal("_packed", upper), lambda packed: F.struct(
        window(packed % F.col("n_words")).alias("hash"), (packed % F.col("n_words")).alias("at")))))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(
        _next_to_equal("_maybe", lambda found: found["hash"]), lambda found: found["at"])))
    covered = F.transform("_starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - at, F.lit(3))))
    return docs.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)).drop(
        "_packed", "_maybe", "_starts")


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules use, one row per input row.

    Words are runs of anything but ASCII white space. A NULL text counts as empty.
    """
    def matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)).cast("long")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumns({
        "words": F.array_remove(F.split("text", BLANK + "+"), ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
    docs = docs.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        matches("[#*$%&|<>]").alias("n_symbols"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        matches(r"[^\p{L}\p{N}\x20\x09-\x0D]").alias("n_other"), matches(r"\p{Lu}").alias("n_capitals"))
    return _repeated_words(docs).drop("words")


def cast_votes(measured: DataFrame) -> DataFrame:
    """Adds a column per rule: 1 for the text, -1 against it, 0 for an abstention."""
    def per(count: str, of: str) -> Column:
        return F.col(count) / F.greatest(F.col(of), F.lit(1))
    figures = {
        "few_letters": per("n_other", "word_chars"),
        "signs": per("n_symbols", "n_words"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "capitals": per("n_capitals", "word_chars"),
        # How far the mean length of a word is from six characters.
        "word_length": F.abs(per("word_chars", "n_words") - 6),
    }

    def vote(figure: Column, good: float | None, bad: float) -> Column:
        against = F.when(figure >= bad, -1)
        return (against if good is None else against.when(figure <= good, 1)).otherwise(0)
    return measured.withColumns({name: vote(figures[name], *bounds) for name, bounds in RULES.items()})


def _probability(share: float, accuracy: dict[str, float]) -> Column:
    """Probability that a text is good: each vote shifts the odds by its rule's accuracy."""
    odds = F.lit(log(share / (1 - share)))
    for name, right in accuracy.items():
        odds += F.col(name) * log(right / (1 - right))
    return 1 / (1 + F.exp(-odds))


def estimate_accuracies(voted: DataFrame, rules: list[str], tolerance: float = 1e-3) -> tuple[float, dict[str, float]]:
    """The share of good texts, and how often each rule is right when it votes, by expectation-maximisation.

    No labels are needed: rules that agree with the others gain weight. Texts
    are first counted by their votes, so a round reads at most three to the
    power of the number of rules rows, however many texts there are. Rounds end
    when no estimate moves by more than ``tolerance``.
    """
    patterns = keep(voted.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    prior = PRIOR_RIGHT / (PRIOR_RIGHT + PRIOR_WRONG)
    estimate = [prior] * (len(rules) + 1)
    while True:
        good = F.col("n") * _probability(estimate[0], dict(zip(rules, estimate[1:])))
        right = [F.sum(F.when(F.col(name) == 1, good).when(F.col(name) == -1, F.col("n") - good)) for name in rules]
        votes = [F.sum(F.when(F.col(name) != 0, F.col("n"))) for name in rules]
        sums = [value or 0.0 for value in patterns.agg(F.sum(good), *right, F.sum("n"), *votes).first()]
        before, half = estimate, len(estimate)
        estimate = [(hits + PRIOR_RIGHT) / (cast + PRIOR_RIGHT + PRIOR_WRONG) for hits, cast in zip(sums[:half], sums[half:])]
        if max(abs(a - b) for a, b in zip(before, estimate)) <= tolerance:
            return estimate[0], dict(zip(rules, estimate[1:]))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whether each text is good enough, from the votes of all rules.

    Returns per input row ``doc_id``, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``base_failed``
    (too short or mostly repetition), ``quality`` (the probability that the
    text is good) and ``kept``. Repeated rows are judged alike, each time. A
    NULL or blank text fails. Other columns are ignored.
    """
    voted = keep(cast_votes(measure_texts(docs, id_col, text_col)), "rule-votes")
    share, accuracy = estimate_accuracies(voted, list(RULES))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    quality = _probability(share, accuracy)
    return voted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), quality.alias("quality"), (~failed & (quality >= 0.5)).alias("kept"))
