"""Detect credentials in documents, using a random forest to filter out false positives.

Permissive regexes find candidates: long runs of characters typical of keys, quoted assignment
values, any value assigned to a secret-like name, and passwords in URLs and commands. There is no
maximum length. Most are hashes, numbers, identifiers or long words. The forest classifies them by
length, character transitions, dictionary coverage, the document's path and the surrounding words.
It is compiled into a SQL expression, so a scan is one pass of built-in functions with no shuffle.
A null or empty text has no candidates, and a null path is treated as empty.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    left,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tallyard.functions.binding import let
from tallyard.llm.kernels.trees import Ensemble, fit_random_forest
from tallyard.llm.training import MAX_TRAINING_ROWS, bounded_sample, collect_examples
from tallyard.operators.evaluation import with_pushdown_barrier
from tallyard.sources.scratch import Scratch

CONTEXT_CHARS = 40

_CANDIDATE_DELIMITER = "\x00"

# Words that are common in placeholders and identifiers, regardless of the corpus.
_COMMON_WORDS = (
    "access api change config data default dummy example fake file here insert key name pass "
    "password path replace sample secret test token user value word your"
).split()
_WORD_LENGTHS = range(3, 9)

# Patterns for the features based on a candidate's surrounding words and path.
_SECRET_KEYWORD_PATTERN = "secret|token|passw|pwd|credential|auth|bearer|key"
_BENIGN_KEYWORD_PATTERN = (
    r"commit|sha\d|md5|hash|checksum|digest|etag|uuid|version|(?<![a-z])id(?![a-z])"
)
_SAMPLE_PATH_PATTERN = (
    r"test|example|sample|fixture|mock|docs?/|readme|\.md$|\.lock$|\.sum$"
)
_CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|secret|credential|deploy|\.(ya?ml|ini|toml|properties)$"
)

# Match a name only from its first character, to keep the search linear in the text length.
_SECRET_PREFIX_PATTERN = (
    r"""(?<![\w.-])(?=[\w.-]++["']?\]?[ \t]*+[=:])"""
    rf"""(?=[\w.-]*?(?i:{_SECRET_KEYWORD_PATTERN}))[^=:]++(?:=>|[=:]=*+)[ \t]*+"""
    # In "auth: password: x", the value belongs to the second name.
    rf"""(?!(?=[\w.-]*?(?i:{_SECRET_KEYWORD_PATTERN}))[\w.-]++(?:[ \t]++[=:]|[=:][ \t])[ \t]*+\S)["']?+"""
)
# Match up to the closing quote, or else up to whitespace or a quote that opens another value.
_SECRET_VALUE_PATTERN = (
    r"""(?<=")(?:\\.|[^"\n])++(?=")|(?<=')(?:\\.|[^'\n])++(?=')"""
    r"""|(?:[^\s"']|(?<![=:,(\[{])["'](?=[^\s,;:)\]}]))++"""
)
_QUOTED_PREFIX_PATTERN = r"""["'](?<=[=:] ?["'])"""
# For a quoted URL with credentials, only the password is a candidate.
_QUOTED_VALUE_PATTERN = (
    r"""(?![\w+.-]++://[^\s/:@"']*+:[^\s/@"']++@)[^\s"']{6,}+(?=["'])"""
)
_URL_LOGIN_PATTERN = r"://[^\s/:@]*+:"
_COMMAND_LOGIN_PATTERN = (
    r"""-(?<!\S-)(?:(?:u|-user)[ =]["']?+[^\s:]++:|-password ["']?+)"""
)
_ASSIGNMENT_PATTERN = "|".join(
    f"({prefix})({value})"
    for prefix, value in (
        (_SECRET_PREFIX_PATTERN, _SECRET_VALUE_PATTERN),
        (_QUOTED_PREFIX_PATTERN, _QUOTED_VALUE_PATTERN),
        (_URL_LOGIN_PATTERN, r"[^\s/@]++(?=@)"),
        (_COMMAND_LOGIN_PATTERN, r"""[^\s"']++"""),
    )
)
_CANDIDATE_PATTERN = r"\x00([^\x00]++)\x00|([A-Za-z0-9+/_-]{16,}={0,2})"

FEATURES = (
    "length",
    "digit_share",
    "upper_case_share",
    "hex_share",
    "separator_share",
    "distinct_share",
    "letter_digit_transitions",
    "case_transitions",
    "repeat_transitions",
    "dictionary_coverage",
    "sample_path",
    "settings_path",
    "secret_word_before",
    "harmless_word_before",
    "secret_word_after",
    "login",
    "assigned",
    "quoted",
)


@dataclass(frozen=True)
class SecretModel:
    """A random forest over :data:`FEATURES`, and the dictionary used for its coverage feature."""

    forest: Ensemble
    dictionary: Sequence[str]


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums of a non-empty array, doubling the stride on each pass."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    levels = sequence(lit(0), log2(size(numbers)).cast("int"))
    return aggregate(levels, numbers, scan_step)


def _locate_candidates(parts: Column) -> Column:
    """Return the offset, value and context of the candidates, at the odd indices of ``parts``."""

    def build_candidate(ends: Column, i: Column) -> Column:
        before = concat_ws("", get(parts, i - 3), get(parts, i - 2), parts[i - 1])
        return struct(
            ends[i - 1].alias("start"),
            right(before, lit(CONTEXT_CHARS)).alias("before"),
            parts[i].alias("value"),
            left(parts[i + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    odd_indices = sequence(lit(1), size(parts) - 2, lit(2))
    part_ends = let(transform(parts, lambda part: F.length(part)), _prefix_sums)
    candidates = let(
        part_ends,
        lambda ends: transform(odd_indices, lambda i: build_candidate(ends, i)),
    )
    return when(size(parts) > 1, candidates)


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract every string that could be a secret, for scanning or labelling.

    The columns are ``doc_id``, ``path``, the zero-based character offset ``start``, and the
    ``value`` with the text ``before`` and ``after`` it.
    """
    sanitized = replace("text", lit(_CANDIDATE_DELIMITER), lit(" "))
    # Delimit assigned values first, or a long name would match as a key and consume its equals sign.
    values_delimited = regexp_replace(
        sanitized,
        _ASSIGNMENT_PATTERN,
        f"$1$3$5$7{_CANDIDATE_DELIMITER}$2$4$6$8{_CANDIDATE_DELIMITER}",
    )
    delimited = regexp_replace(
        values_delimited,
        _CANDIDATE_PATTERN,
        f"{_CANDIDATE_DELIMITER}$1$2{_CANDIDATE_DELIMITER}",
    )
    return docs.select(
        "doc_id",
        col(path_col).alias("path"),
        inline(let(split(delimited, _CANDIDATE_DELIMITER), _locate_candidates)),
    )


def _count_covered_characters(dictionary: Sequence[str]) -> Column:
    """Count the characters of ``value`` that are part of a dictionary word."""
    words_sql = ", ".join(f"'{word}'" for word in dictionary)
    lengths_sql = ", ".join(map(str, _WORD_LENGTHS))
    lookaheads_sql = (
        f"regexp_extract_all(lower(value), '(?=([a-z]{{0,{max(_WORD_LENGTHS)}}})).')"
    )
    is_word_sql = f"n <= length(ahead) AND left(ahead, n) IN ({words_sql})"
    longest_match_sql = (
        f"coalesce(array_max(filter(array({lengths_sql}), n -> {is_word_sql})), 0)"
    )
    # ``rest`` counts the characters, from the current one on, covered by the words matched so far.
    merge_sql = (
        "named_struct('rest', greatest(seen.rest - 1, word),"
        " 'covered', seen.covered + int(seen.rest > 1 OR word > 0))"
    )
    return expr(
        f"aggregate(transform({lookaheads_sql}, ahead -> {longest_match_sql}),"
        f" named_struct('rest', 0, 'covered', 0), (seen, word) -> {merge_sql}).covered"
    )


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, length = col("value"), F.length("value")
    path, before, after = (
        lower(coalesce(name, lit(""))) for name in ("path", "before", "after")
    )
    same_line_before = substring_index(before, "\n", -1)

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = {
        "length": length,
        "digit_share": match_ratio("[0-9]"),
        "upper_case_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio("[0-9A-Fa-f]"),
        "separator_share": match_ratio("[-_/.]"),
        "distinct_share": size(array_distinct(split(value, ""))) / length,
        "letter_digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": _count_covered_characters(dictionary) / length,
        "sample_path": path.rlike(_SAMPLE_PATH_PATTERN),
        "settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "secret_word_before": same_line_before.rlike(_SECRET_KEYWORD_PATTERN),
        "harmless_word_before": same_line_before.rlike(_BENIGN_KEYWORD_PATTERN),
        "secret_word_after": substring_index(after, "\n", 1).rlike(
            _SECRET_KEYWORD_PATTERN
        ),
        "login": before.rlike(rf"(?:{_URL_LOGIN_PATTERN}|{_COMMAND_LOGIN_PATTERN})\z"),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "quoted": before.rlike(r"""["']\z""") & after.rlike("""^["']"""),
    }
    return {name: features[name].cast("double") for name in FEATURES}


def find_frequent_words(docs: DataFrame, min_frequency: float = 1e-4) -> list[str]:
    """Return the short words that each make up at least ``min_frequency`` of all short words.

    Words are counted over the full texts, so they reflect the languages of the corpus. The result
    has at most ``1 / min_frequency`` words.
    """
    word_pattern = rf"(?<!\p{{L}})[A-Za-z]{{{min(_WORD_LENGTHS)},{max(_WORD_LENGTHS)}}}+(?!\p{{L}})"
    words = docs.select(
        explode(regexp_extract_all("text", lit(word_pattern), 0)).alias("word")
    )
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.table(words.groupBy(lower("word").alias("word")).count())
        total = counts.agg(F.sum("count")).first()[0] or 0
        return [
            row.word
            for row in counts.where(col("count") >= min_frequency * total).collect()
        ]


def train_secret_model(
    findings: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    corpus: DataFrame | None = None,
) -> SecretModel:
    """Fit a model on candidates labelled with a boolean ``is_secret``.

    ``findings`` needs ``path``, ``before``, ``value`` and ``after`` as returned by
    :func:`find_candidates`. Rows without a label or a value are ignored, and at most
    ``max_training_rows`` are sampled by hash. With no training rows, every candidate scores 0.5
    and is therefore classified as a secret.

    The dictionary is built by running :func:`find_frequent_words` on ``corpus``, which defaults
    to the text surrounding all the findings.
    """
    labelled = findings.select("path", "before", "value", "after", "is_secret").where(
        col("is_secret").isNotNull() & (col("value") != "")
    )
    if corpus is None:
        corpus = labelled.select(concat_ws(" ", "before", "after").alias("text"))
    dictionary = sorted({*_COMMON_WORDS, *find_frequent_words(corpus)})
    with Scratch(findings.sparkSession) as scratch:
        sample = scratch.table(bounded_sample(labelled, max_training_rows))
        featurized = sample.withColumns(_build_features(dictionary))
        examples, labels = collect_examples(featurized, FEATURES, "is_secret")
    return SecretModel(fit_random_forest(examples, labels), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Return one scored row per candidate, with its location but not its full value.

    The columns are ``doc_id``, ``start`` and ``length`` in characters, a ``preview`` of at most
    four characters, the forest's ``score``, and ``is_secret`` (``score >= min_score``).
    """
    featurized = find_candidates(docs, path_col).withColumns(
        _build_features(model.dictionary)
    )
    scored = with_pushdown_barrier(
        featurized, score=expr(model.forest.to_sql(FEATURES))
    )
    return scored.select(
        "doc_id",
        "start",
        F.length("value").alias("length"),
        expr("left(value, least(4, length(value) div 4)) AS preview"),
        "score",
        (col("score") >= min_score).alias("is_secret"),
    )
