"""Detect credentials in text using only built-in Spark functions.

Three regex rules cover the common formats. Any other token of 16 or more key-like characters (the
length of the shortest access key) is scored by two character-level Markov chains, one trained on
random strings and one on ordinary identifiers. It is reported if the log-likelihood ratio favors
the random chain.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    get,
    greatest,
    initcap,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sha2,
    sort_array,
    split,
    substring,
    transform,
    translate,
    trim,
    unhex,
    upper,
    xxhash64,
    zeroifnull,
)

from curbledger.llm.corpus import null_to_empty
from curbledger.llm.spans import find_all, let, named_struct, prefix_scan


@dataclass(frozen=True)
class SecretRule:
    """A regex rule whose capture ``group`` holds the secret.

    The group must end the match and have at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
RANDOM_CANDIDATE_RULE = SecretRule("random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")

# Key-like characters fall in the ASCII range "+" to "z". The preceding code is the start symbol.
_START = ord("*")
_SYMBOLS = ord("z") - ord("*") + 1
_PSEUDO_COUNT = 0.5

# Each log ratio is quantized to quarter bits and stored as an ASCII code, offset from the midpoint.
# The whole model is then one binary literal, which an expression can index in constant time.
_NEUTRAL, _STEPS_PER_BIT = 64, 4


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio, random versus ordinary, of each character transition."""

    log_ratios: bytes

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit both Markov chains from the transition counts in ``text`` labelled by ``is_random``.

        Nulls and characters outside the key alphabet are skipped. Without samples of both labels,
        every log ratio is 0, so the model reports nothing.
        """
        tokens = regexp_extract_all("text", lit("[A-Za-z0-9+/_-]+"), 0)
        transitions = (
            samples.filter(col("is_random").isNotNull())
            .select("is_random", explode(tokens).alias("run"))
            .select("is_random", explode(_steps(col("run"))).alias("step"))
        )
        counts = {label: [0] * _SYMBOLS**2 for label in (True, False)}
        for label, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[label][transition] = count
        if not all(map(any, counts.values())):
            return cls(bytes([_NEUTRAL]) * _SYMBOLS**2)
        log_probs = zip(
            _compute_log_probabilities(counts[True]),
            _compute_log_probabilities(counts[False]),
        )
        codes = (
            _NEUTRAL + _STEPS_PER_BIT * (random - ordinary)
            for random, ordinary in log_probs
        )
        return cls(bytes(min(127, max(0, round(code))) for code in codes))

    def bits_per_character(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio of a key-like token; positive if it looks random."""

        def add_code(acc: Column, transition: Column) -> Column:
            return acc + F.ascii(
                substring(lit(self.log_ratios), transition + 1, 1).cast("string")
            )

        mean_code = aggregate(_steps(token), lit(0.0), add_code) / length(token)
        return (mean_code - _NEUTRAL) / _STEPS_PER_BIT


def scan_for_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = 1.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each finding in the whole ``text``.

    Offsets are zero-based code points, with ``end`` exclusive. Findings are sorted by start, then
    by their order in ``RULES``. A ``random`` finding has 16 or more characters, contains a letter,
    scores above ``min_bits`` per character, and is not covered by a rule's finding. Null or empty
    text has no findings. Rows are scanned independently, and an existing ``secrets`` column is
    replaced.

    A finding spans only the secret by default. With ``whole_matches`` it spans the full regex
    match, so an assignment starts at its keyword.
    """
    text = null_to_empty("text")

    def looks_random(candidate: Column) -> Column:
        return candidate.secret.rlike("[A-Za-z]") & (
            model.bits_per_character(candidate.secret) > min_bits
        )

    rule_matches = (
        _find_rule_matches(text, rule, rank, whole_matches)
        for rank, rule in enumerate(RULES)
    )
    random_matches = F.filter(
        _find_rule_matches(text, RANDOM_CANDIDATE_RULE, len(RULES)), looks_random
    )
    findings = let(
        sort_array(concat(*rule_matches, random_matches)), _drop_covered_candidates
    )
    spans = transform(
        findings,
        lambda span: named_struct(kind=span.kind, start=span.start, end=span.end),
    )
    return docs.withColumn("secrets", spans)


def generate_training_samples(docs: DataFrame, max_samples: int = 10_000) -> DataFrame:
    """Generate labelled training rows from up to ``max_samples`` phrases of an unlabelled corpus.

    Each phrase is formatted as an identifier in common naming styles, and its digest is encoded as
    a random string in common alphabets. The ordinary chain thus learns the corpus' own languages.
    """
    texts = docs.select(null_to_empty("text"))
    num_docs = max(1, texts.count())
    stride = max(1, num_docs // max_samples)
    samples_per_doc = math.ceil(max_samples / num_docs)
    phrases = regexp_extract_all("text", lit(r"\S{1,32}(?:\s\S{1,32}){0,2}"), 0)
    hashed = transform(
        phrases, lambda phrase: named_struct(draw=xxhash64(phrase), phrase=phrase)
    )
    sampled = (
        texts.filter(pmod(xxhash64("text"), stride) == 0)
        .select(inline(F.slice(sort_array(hashed), 1, samples_per_doc)))
        .distinct()
        .orderBy("draw", "phrase")
        .limit(max_samples)
    )
    variants = [
        *(
            named_struct(text=text, is_random=lit(False))
            for text in _generate_identifiers(sampled.phrase)
        ),
        *(
            named_struct(text=text, is_random=lit(True))
            for text in _generate_random_strings(sampled.phrase)
        ),
    ]
    return sampled.select(inline(array(*variants)))


def _generate_identifiers(phrase: Column) -> list[Column]:
    words = trim(regexp_replace(phrase, "[^A-Za-z]+", " "))
    lower = F.lower(words)
    year = (1980 + pmod(xxhash64(phrase), 60)).cast("string")
    return [
        translate(lower, " ", ""),
        translate(lower, " ", "_"),
        translate(upper(words), " ", "_"),
        translate(upper(words), " ", ""),
        translate(initcap(words), " ", ""),
        translate(concat_ws(" ", lower, year), " ", "-"),
        translate(concat_ws(" ", year, words), " ", "/"),
    ]


def _generate_random_strings(phrase: Column) -> list[Column]:
    digest = sha2(phrase, 256)
    base64 = F.base64(unhex(digest))
    base36 = conv(left(digest, lit(15)), 16, 36)
    hexadecimal = right(digest, lit(16))
    return [
        hexadecimal,
        upper(hexadecimal),
        base36,
        F.lower(base36),
        base64,
        translate(reverse(base64), "+/", "-_"),
    ]


def _find_rule_matches(
    text: Column, rule: SecretRule, rank: int, whole_matches: bool = False
) -> Column:
    def to_finding(span: Column) -> Column:
        secret = regexp_extract(span.match, rule.pattern, rule.group)
        reported_text = span.match if whole_matches else secret
        start = span.end - length(reported_text)
        kind = lit(rule.kind)
        return named_struct(
            start=start, rank=lit(rank), end=span.end, kind=kind, secret=secret
        )

    findings = transform(find_all(text, rule.pattern), to_finding)
    return F.filter(findings, lambda finding: length(finding.secret) >= rule.min_length)


def _drop_covered_candidates(findings: Column) -> Column:
    def filter_findings(running_max_ends: Column) -> Column:
        def should_keep(finding: Column, index: Column) -> Column:
            is_uncovered = finding.end > zeroifnull(get(running_max_ends, index - 1))
            return (finding.kind != RANDOM_CANDIDATE_RULE.kind) | is_uncovered

        return F.filter(findings, should_keep)

    return let(prefix_scan(findings.end, greatest), filter_findings)


def _steps(token: Column) -> Column:
    """Encode each (previous, current) character transition in ``token`` as one integer."""

    def encode_transitions(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: zeroifnull(get(symbols, i - 1)) * _SYMBOLS + symbol,
        )

    return let(
        transform(split(token, ""), lambda char: F.ascii(char) - _START),
        encode_transitions,
    )


def _compute_log_probabilities(counts: list[int]) -> list[float]:
    rows = [
        counts[start : start + _SYMBOLS] for start in range(0, len(counts), _SYMBOLS)
    ]
    totals = [sum(row) + _PSEUDO_COUNT * _SYMBOLS for row in rows]
    return [
        math.log2((n + _PSEUDO_COUNT) / total)
        for row, total in zip(rows, totals)
        for n in row
    ]
