"""Quality rules for documents: line-first cleaning in plain DataFrame expressions.

Every line is judged on its own: does it read like prose, or is it navigation, symbol noise, shouting or a boilerplate
notice? Failing lines go, and a document that loses too much of its text with them is rejected. Before that, a base
check turns away documents that are too short or mostly repeat themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecdc.functions.fence import with_columns_once
from lakecdc.llm.columns import WORD, let, position_span, set_aside, sorted_grams, words

SYMBOLS = r"[#*$%&|<>]+"
STUTTER = r"(?<![^\x20\t])([^\x20\t]++)[\x20\t]\1(?![^\x20\t])"

PUNCTUATION = r"[.!?,;:。！？।؟]"

#: Notices that sites repeat on every page, as patterns over lower case. They cover English only.
BOILERPLATE = (
    "all rights? reserved", r"(?:copyright|\(c\)|©) *(?:\(c\)|©)? *[0-9]{4}",
    r"(?:licen[sc]ed|released|distributed|published|available|provided) under (?:[^ ]+ ){0,6}"
    r"(?:licen[sc]es?|cc|creative commons|mit|bsd|apache|[al]?gpl|gnu|mpl)(?![a-z])", r"cc[ -]by(?![a-z])",
    "(?:we|this (?:web)?site|our (?:web)?site) uses? cookies[^.]*", "(?:accept|manage|reject) (?:all )?cookies",
    "cookie (?:policy|notice|settings|preferences)", "by [^.]{1,80} you (?:agree|consent) to[^.]*",
    "privacy (?:policy|notice|statement)", "terms (?:of use|of service|and conditions|& conditions)",
    "(?:please )?enable javascript[^.]*", "(?:subscribe to|sign up for) our [^.]*", "click here(?: to [^.]*)?",
    "share this(?: [a-z]+)?", "skip to (?:main )?content")

#: Entries that menus of most sites have, in lower case.
MENU_ENTRIES = (
    "home", "home ?page", "about", "about us", "contact", "contact us", "products", "services", "news", "blog", "shop", "store",
    "log ?in", "log ?out", "sign in", "sign up", "register", "my account", "search", "help", "support", "faq", "careers", "jobs",
    "press", "sitemap", "privacy", "terms", "imprint", "startseite", "über uns", "kontakt", "impressum", "datenschutz", "anmelden",
    "accueil", "à propos", "connexion", "mentions légales", "inicio", "contacto", "quiénes somos", "iniciar sesión")


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules; shares are of the line's words or of the document's characters."""

    max_symbol_share: float = 0.3     # words' share of symbol runs: markup rests, menus with | or > between entries
    max_shout_share: float = 0.3      # runs of two or more exclamation marks per word
    max_stutter_share: float = 0.2    # words said twice in a row
    max_unpunctuated_words: int = 60  # a longer line without any punctuation is a list of keywords
    max_menu_words: int = 5           # a line this short without punctuation is a heading or an entry of a menu
    min_menu_lines: int = 4           # so many of them in a row are a menu if two are entries that most sites have
    min_list_lines: int = 20          # so many of them in a row are a menu whatever they say
    min_notice_share: float = 0.5     # characters of a line in notice phrases; below it they are part of running text
    min_kept_share: float = 0.5       # characters that remain; below it the document is rejected


def repeated_gram_words(tokens: Column, k: int) -> Column:
    """Number of words inside windows of ``k`` words that the same text holds twice or more."""
    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, j: F.least(F.lit(k).cast("long"), F.coalesce(F.get(starts, j + 1) - s, F.lit(k)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(grams: Column, span: Column) -> Column:
        same = lambda a, b: F.coalesce(a.bitwiseAND(-span) == b.bitwiseAND(-span), F.lit(False))
        hits = F.filter(grams, lambda g, j: (same(g, F.get(grams, j + 1)) | (same(g, F.get(grams, j - 1)))))
        return F.sort_array(F.transform(hits, lambda g: g.bitwiseAND(span - 1)))

    return let(position_span(F.size(tokens)),
               lambda span: let(sorted_grams(tokens, k, span), lambda grams: let(repeated(grams, span), covered)))


def line_passes(line: Column, rules: LineRules) -> Column:
    """Whether a line with words reads like prose."""
    n = F.size(F.split(F.trim(line), " +"))
    notices = f"(?<![a-z])(?:{'|'.join(BOILERPLATE)})"  # places inside words are passed over at once
    rest = F.length(F.trim(F.regexp_replace(F.lower(line), notices, "")))
    notice = F.when(F.lower(line).rlike(notices), rest <= (1 - rules.min_notice_share) * F.length(F.trim(line))).otherwise(False)
    return let(n, lambda n: ~(
        (F.regexp_count(line, F.lit(SYMBOLS)) > n * rules.max_symbol_share)
        | (F.regexp_count(line, F.lit("!!+")) > n * rules.max_shout_share)
        | (F.regexp_count(line, F.lit(STUTTER)) > n * rules.max_stutter_share)
        | ((n > rules.max_unpunctuated_words) & ~line.rlike(PUNCTUATION))
        | notice))


def menu_marks(lines: Column, rules: LineRules) -> Column:
    """Per line "x" if it is in a menu: a run of short lines that is long or holds entries most menus have.

    Length alone is no evidence in a short run, which may as well be the ingredients of a recipe.
    """
    short = lambda line: (F.size(F.split(F.trim(line), " +")) <= rules.max_menu_words) & ~line.rlike(PUNCTUATION)
    known = lambda line: F.lower(line).rlike(rf"^\s*(?:{'|'.join(MENU_ENTRIES)})\s*$")
    marks = F.array_join(F.transform(lines, lambda line: F.when(~short(line), "-").when(known(line), "k").otherwise("s")), "")
    menu = f"^(?:.{{{rules.min_list_lines},}}|(?=s*ks*k).{{{rules.min_menu_lines},}})$"
    runs = F.transform(F.regexp_extract_all(marks, F.lit("-+|[ks]+"), F.lit(0)), lambda run: F.when(
        ~run.startswith("-") & run.rlike(menu), F.repeat(F.lit("x"), F.length(run))).otherwise(run))
    return F.split(F.array_join(runs, ""), "")


def judge_documents(documents: DataFrame, *, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """All rows and columns of ``documents`` plus a struct ``quality``.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, clean_text (the passing lines,
    in order) and kept. A null or empty text has no words, fails the base check and has an empty clean text. Lines
    without words are dropped from the clean text but count for nothing. Every row is judged by its own text, whole however
    long it is, so repeated rows get equal results.
    """
    texts, own_columns = set_aside(documents, text_col)
    text = F.col("text")
    parts = with_columns_once(texts, {
        "tokens": words(text),
        "lines": F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))})
    n_words = F.size("tokens").cast("long")
    measured = with_columns_once(with_columns_once(parts, {"marks": menu_marks(F.col("lines"), rules)}), {
        "n_words": n_words,
        "word_chars": F.aggregate("tokens", F.lit(0).cast("long"), lambda total, word: total + F.length(word)),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.when(n_words >= 8, repeated_gram_words(F.col("tokens"), 8)).otherwise(0).cast("long"),
        "clean_lines": F.filter("lines", lambda line, i: line_passes(line, rules) & (F.get("marks", i) != "x"))})
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + F.length(line))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    kept = ~base_failed & (chars(F.col("clean_lines")) >= rules.min_kept_share * chars(F.col("lines")))
    quality = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base_failed.alias("base_failed"), F.array_join("clean_lines", "\n").alias("clean_text"),
                       kept.alias("kept"))
    return measured.select(*own_columns, quality.alias("quality"))

