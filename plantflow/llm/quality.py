"""Line-level quality filtering: remove lines that violate a rule, then reject documents that lose too much text.

All logic uses built-in per-row expressions, so there is no shuffle and no Python runs on the executors.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.llm.columns import (
    ROW_COLUMN,
    WORD_PATTERN,
    pack_row,
    text_or_empty,
    unpack_row,
    word_count,
    split_words,
)

RULES = ("navigation", "boilerplate", "punctuation")

_NGRAM_SIZE = 3
_SYMBOL_PATTERN = "[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>{}~^]|[!?](?=[!?])|(?<=[!?])[!?]"
_NOISE_PREFILTER_PATTERN = r"[#*$%&|<>{}~^!?]"
# Matches through the last Latin, CJK, Arabic or Indic sentence terminator, including closing quotes and brackets.
_COMPLETE_SENTENCES_PATTERN = (
    r"""(?s)^.*(?:[.!?…؟।]["'”’»)\]]*(?!\S)|[。！？][」』”]?)"""
)
# Menu item separators. Those that also occur inside words count only when surrounded by whitespace.
_MENU_MARKS = "|•·›→"
_SPACED_MENU_MARKS = ">»/"
_MENU_SEPARATOR_PATTERN = rf"[{_MENU_MARKS}]|\s[{_SPACED_MENU_MARKS}]\s"
# Common navigation labels and boilerplate on English, French, German and Spanish web pages.
_MENU_LABELS = (
    "back to top",
    "click here",
    "home",
    "load more",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
    "accueil",
    "aller au contenu",
    "cliquez ici",
    "lire la suite",
    "page suivante",
    "retour en haut",
    "se connecter",
    "anmelden",
    "hier klicken",
    "nach oben",
    "nächste seite",
    "startseite",
    "weiterlesen",
    "zum inhalt springen",
    "haz clic aquí",
    "iniciar sesión",
    "inicio",
    "leer más",
    "página siguiente",
    "saltar al contenido",
    "volver arriba",
)
_BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
    "mentions légales",
    "politique de confidentialité",
    "tous droits réservés",
    "utilise des cookies",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "verwendet cookies",
    "aviso legal",
    "política de privacidad",
    "todos los derechos reservados",
    "utiliza cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    A line is `navigation` if it consists of one of `menu_labels`, or lists at least three items averaging
    at most `max_menu_item_words` words. It is `boilerplate` if it duplicates an earlier line, or contains
    one of `boilerplate_phrases` and is at most `max_notice_chars` characters long. It fails `punctuation` if
    more than `max_unfinished_share` of it follows its last sentence terminator, or if symbols and repeated
    punctuation exceed `max_noise_share` of its length.
    """

    menu_labels: tuple[str, ...] = _MENU_LABELS
    max_menu_item_words: int = 4
    boilerplate_phrases: tuple[str, ...] = _BOILERPLATE_PHRASES
    max_notice_chars: int = 300
    max_unfinished_share: float = 0.75
    max_noise_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, quality metrics and filter flags to each document.

    These metrics use the full original `text`: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines
    that contain a word and duplicate an earlier line) and `n_repeat_words` (words in a trigram that
    occurs more than once). `base_failed` flags documents with too few words or too much repetition.

    `clean_text` omits failing lines and preserves blank ones. `n_<rule>_lines` counts lines by the first
    of `RULES` they violate, and `lost_share` is the fraction of characters removed, excluding newlines.
    `kept` is false if `base_failed` is set or `lost_share` exceeds its threshold. Null text is treated as
    empty: all metrics are zero and it is not kept. Rows are evaluated independently, including duplicates.
    Other columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    text, lines = F.col("text"), F.col("lines")
    checked_lines = F.transform(
        lines,
        lambda line: F.struct(
            line.text.alias("text"), _first_violated_rule(line, rules).alias("fault")
        ),
    )
    passed_lines = F.filter("judged", lambda line: line.fault.isNull()).getField("text")
    failed_lines = F.filter("judged", lambda line: line.fault.isNotNull()).getField(
        "text"
    )
    count_cols = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(
            F.filter(lines, lambda line: line.is_repeat & line.text.rlike(WORD_PATTERN))
        ),
        "n_repeat_words": _count_duplicate_ngram_words(F.col("windows")),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    flag_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("lost_share") <= rules.max_lost_share),
    }
    cleaning_cols = {
        "lost_share": F.length(F.array_join(failed_lines, ""))
        / F.greatest(F.length(text) - F.size(lines) + 1, F.lit(1)),
        **{f"n_{rule}_lines": _count_line_violations(rule) for rule in RULES},
        "clean_text": F.array_join(passed_lines, "\n"),
    }
    assessed_df = (
        pack_row(docs, text=text_or_empty())
        .withColumns({"words": split_words(text), "lines": _lines(text)})
        .withColumns(
            {"windows": _sorted_ngrams(F.col("words")), "judged": checked_lines}
        )
        .withColumns(
            {name: count.cast("long") for name, count in count_cols.items()}
            | cleaning_cols
        )
        .withColumns(flag_cols)
    )
    # Use a generator to block predicate pushdown. Otherwise the optimizer would inline an output column's
    # full expression into any downstream filter on it, where parts would be evaluated once per word.
    output_cols = [*count_cols, *flag_cols, *cleaning_cols]
    return unpack_row(
        assessed_df.select(ROW_COLUMN, F.inline(F.array(F.struct(*output_cols)))),
        *output_cols,
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return documents that pass `assess_quality`, with their original columns and failing lines removed from `text`."""
    assessed_df = assess_quality(pack_row(docs, text=F.col("text")), rules)
    return unpack_row(
        assessed_df.filter("kept").select(ROW_COLUMN, "clean_text"),
        text=F.col("clean_text"),
    )


def _lines(text: Column) -> Column:
    """Return each line's `text` and `is_repeat` flag. Sorting makes duplicates adjacent, earliest first."""

    def flag_duplicates(sorted_lines: Column) -> Column:
        def flag_line(line: Column, index: Column) -> Column:
            is_duplicate = F.get(sorted_lines, index - 1).text.eqNullSafe(line.text)
            return F.struct(
                line.number.alias("number"),
                line.text.alias("text"),
                is_duplicate.alias("is_repeat"),
            )

        return F.sort_array(F.transform(sorted_lines, flag_line))

    numbered_lines = F.transform(
        F.split(text, "\n"),
        lambda line, index: F.struct(line.alias("text"), index.alias("number")),
    )
    return F.transform(F.array(F.sort_array(numbered_lines)), flag_duplicates)[0]


def _first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule the line violates, or null if there is none."""
    return (
        F.when(~line.text.rlike(WORD_PATTERN), None)
        .when(_is_navigation(line.text, rules), "navigation")
        .when(line.is_repeat | _is_boilerplate(line.text, rules), "boilerplate")
        .when(_is_badly_punctuated(line.text, rules), "punctuation")
    )


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    num_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
    num_words = word_count(F.regexp_replace(line, _MENU_SEPARATOR_PATTERN, " "))
    # Prefilter with substring checks: they are much faster than the regex, and few lines contain a separator.
    has_separator = reduce(or_, map(line.contains, _MENU_MARKS + _SPACED_MENU_MARKS))
    is_menu = (
        has_separator
        & (num_separators >= 2)
        & (num_words <= rules.max_menu_item_words * (num_separators + 1))
    )
    return (
        line.rlike(rf"(?iU)^\W*{_regex_alternation(rules.menu_labels)}\W*$") | is_menu
    )


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    return (F.length(line) <= rules.max_notice_chars) & line.rlike(
        rf"(?iU)\b{_regex_alternation(rules.boilerplate_phrases)}\b"
    )


def _is_badly_punctuated(line: Column, rules: QualityRules) -> Column:
    length = F.length(F.rtrim(line))
    unfinished_length = length - F.length(
        F.regexp_extract(line, _COMPLETE_SENTENCES_PATTERN, 0)
    )
    is_noisy = line.rlike(_NOISE_PREFILTER_PATTERN) & (
        F.regexp_count(line, F.lit(_NOISE_PATTERN)) > rules.max_noise_share * length
    )
    return (unfinished_length > rules.max_unfinished_share * length) | is_noisy


def _regex_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _count_line_violations(rule: str) -> Column:
    return F.size(F.filter("judged", lambda line: line.fault == rule)).cast("long")


def _sorted_ngrams(words: Column) -> Column:
    """Return n-grams sorted so duplicates are adjacent, as structs of words and start index with fields named from "0"."""
    num_ngrams = F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    shifted = (F.slice(words, 1 + offset, num_ngrams) for offset in range(_NGRAM_SIZE))
    return F.sort_array(
        F.arrays_zip(*shifted, F.slice(F.sequence(F.lit(0), num_ngrams), 1, num_ngrams))
    )


def _count_duplicate_ngram_words(ngrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        # Adjacent sorted n-grams usually differ in their last word, so compare it first.
        word_matches = (
            ngrams[index][str(offset)] == ngrams[index + 1][str(offset)]
            for offset in reversed(range(_NGRAM_SIZE))
        )
        return reduce(and_, word_matches)

    def get_word_positions(index: Column) -> Column:
        starts = (
            ngrams[index + pair_offset][str(_NGRAM_SIZE)] for pair_offset in (0, 1)
        )
        return F.array(
            *(start + offset for start in starts for offset in range(_NGRAM_SIZE))
        )

    duplicate_indices = F.filter(F.sequence(F.lit(0), F.size(ngrams) - 2), equals_next)
    return F.when(
        F.size(ngrams) > 1,
        F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        ),
    ).otherwise(0)
