"""Quality rules that judge a document line by line before judging it as a whole.

Every line is tested for signs of navigation, markup debris, shouting, boilerplate phrases and
unfinished fragments. Failing lines are removed; a document that loses too many of its words
with them is rejected, as is one too short or too repetitive to begin with. Everything is a
column expression over one row, so the job has no shuffle and reads each text once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.words import let, words_of
from enrichflow.operators.partitioning import filter_computed

#: Characters that are markup or separators rather than prose.
SYMBOLS = "#*$%&|<>"

#: Phrases of site furniture in English, German, French and Spanish; a short line that holds one, as
#: whole words, is boilerplate. Bare menu entries such as "Log in" fail as fragments already.
BOILERPLATE = (
    "enable javascript", "cookie policy", "privacy policy", "uses cookies", "use cookies", "terms of use",
    "terms of service", "all rights reserved", "lorem ipsum", "sign up for", "log in to", "read more about",
    "click here", "subscribe to our",
    "javascript aktivieren", "verwendet cookies", "verwenden cookies", "datenschutzerklärung",
    "nutzungsbedingungen", "alle rechte vorbehalten", "hier klicken", "klicken sie hier",
    "newsletter abonnieren",
    "activer javascript", "utilise des cookies", "utilisons des cookies", "politique de confidentialité",
    "conditions d'utilisation", "tous droits réservés", "cliquez ici", "abonnez-vous à",
    "activar javascript", "utiliza cookies", "utilizamos cookies", "política de privacidad",
    "términos de uso", "todos los derechos reservados", "haga clic aquí", "suscríbete a")
_BOILERPLATE_PATTERN = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"

#: Counts that ``judge`` reports besides its verdict.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the rules."""

    min_words: int = 50
    #: A document fails when more than this percentage of its words repeat in 3-word windows.
    max_repeated_percent: int = 50
    #: Symbols per word from which a line is navigation or debris.
    max_symbols_per_word: float = 0.3
    #: A line of so many characters or more without a lower-case letter is shouting.
    min_shouting_chars: int = 12
    #: A line of fewer words must end in punctuation.
    min_words_unpunctuated: int = 8
    #: A line of more words is never boilerplate for the phrases it holds.
    max_boilerplate_words: int = 30
    #: A document is rejected when it loses more than this percentage of its words.
    max_lost_percent: int = 30


def count_symbols(text: Column) -> Column:
    """Number of characters of ``SYMBOLS`` in ``text``."""
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def line_passes(line: Column, n_words: Column, symbols: Column, rules: QualityRules) -> Column:
    """Whether a line with these counts passes every rule; blank lines pass."""
    shouting = ((F.length(line) >= rules.min_shouting_chars) & (F.upper(line) == line)
                & (F.lower(line) != line))
    fragment = ((n_words < rules.min_words_unpunctuated)
                & ~line.rlike("[\\p{P}][ \\t-\\r]*$"))
    boilerplate = ((n_words <= rules.max_boilerplate_words)
                   & F.lower(line).rlike(_BOILERPLATE_PATTERN))
    failed = ((symbols >= rules.max_symbols_per_word * n_words) | fragment | shouting
              | boilerplate)
    return (n_words == 0) | ~failed


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more among ``words``."""
    windows = F.transform(F.slice(words, 3, F.greatest(F.size(words), F.lit(1))),
                          lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(
            F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_places(ordered: Column) -> Column:
        repeats = F.filter(ordered, lambda x, i: F.coalesce(
            F.get(ordered, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
            F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)))
        return F.sort_array(F.transform(repeats, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(ordered, repeated_places), covered))

    return let(windows, count)


def judge(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` with a struct column ``quality`` of counts, verdict and cleaned text.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_lost_words`` (longs), ``base_failed``, ``kept`` (booleans) and ``cleaned`` (the passing
    lines). A null text counts as empty, and an empty text fails for its length. Rows are judged
    alone: repeated rows get the same verdict, an empty table gives an empty result, and other
    columns pass through. An input column named ``quality`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def lines_of(t: Column) -> Column:
        counted = F.transform(F.split(t, "\n"), lambda line: F.struct(
            line.alias("line"), F.size(words_of(line)).alias("n"),
            count_symbols(line).alias("symbols")))
        return F.transform(counted, lambda x: F.struct(
            x["line"].alias("line"), x["n"].alias("n"), x["symbols"].alias("symbols"),
            line_passes(x["line"], x["n"], x["symbols"], rules).alias("ok")))

    def measured(lines: Column, words: Column) -> Column:
        filled = F.transform(F.filter(lines, lambda x: x["n"] > 0), lambda x: x["line"])
        lost = F.aggregate(lines, F.lit(0),
                           lambda n, x: n + F.when(x["ok"], 0).otherwise(x["n"]))
        symbols = F.aggregate(lines, F.lit(0), lambda n, x: n + x["symbols"])
        passing = F.transform(F.filter(lines, lambda x: x["ok"]), lambda x: x["line"])
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            let(filled, lambda f: F.size(f) - F.size(F.array_distinct(f)))
            .cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            lost.cast("long").alias("n_lost_words"),
            F.array_join(passing, "\n").alias("cleaned"))

    measures = let(words_of(text), lambda words: let(
        lines_of(text), lambda lines: measured(lines, words)))

    def verdict(m: Column) -> Column:
        base_failed = ((m["n_words"] < rules.min_words)
                       | (100 * m["n_repeat_words"] > rules.max_repeated_percent * m["n_words"]))
        lost = 100 * m["n_lost_words"] > rules.max_lost_percent * m["n_words"]
        return F.struct(
            *[m[name].alias(name) for name in COUNTS],
            base_failed.alias("base_failed"), (~base_failed & ~lost).alias("kept"),
            m["cleaned"].alias("cleaned"))

    return docs.withColumn("quality", let(measures, verdict))


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, with their failing lines removed; same columns as ``docs``.

    ``n_chars``, where present, is counted anew.
    """
    columns = docs.columns
    judged = judge(docs.withColumn("__input_quality", F.col("quality"))
                   if "quality" in columns else docs, rules)
    good = filter_computed(judged, F.col("quality.kept"))
    taken = {"text": F.col("quality.cleaned")}
    if "n_chars" in columns:
        taken["n_chars"] = F.length(F.col("quality.cleaned")).cast("long")
    if "quality" in columns:
        taken["quality"] = F.col("__input_quality")
    return good.select(*[taken.get(c, F.col(f"`{c}`")).alias(c) for c in columns])
