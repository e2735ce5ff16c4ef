"""Detect credentials in text using regex rules for known formats and a character-level randomness model.

Two first-order Markov models, one of random strings and one of ordinary identifiers, are trained from
labelled samples. A long token is flagged as a secret if it is much more likely under the first model. The
scan is a single projection of built-in functions with no shuffle, so it also works on streaming DataFrames.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty
from skyledger.llm.expressions import chunks, indices, let, cumulative_sum
from skyledger.llm.training import bounded_sample
from skyledger.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost matches of `pattern` whose secret has at least `min_chars` characters.

    The secret is the capture group numbered `group`, which must end where the match ends.
    """

    kind: str
    pattern: str
    min_chars: int
    group: int = 0


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_SECRET_RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, 12, group=2),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", 18),
    SecretRule("hex", "[0-9a-f]{16,}", 16),
)
RANDOM_TOKEN_RULE = SecretRule("markov", "[A-Za-z0-9+/_-]{16,}", 16)

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
CLASS_MODEL_WEIGHT = 0.25


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character bigram in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, max_samples: int = 100_000) -> "RandomnessModel":
        """Train both Markov chains on at most `max_samples` rows of `sample` (a string) and `is_random`.

        Rows containing nulls and characters outside `ALPHABET` are skipped. If either class is
        missing, every ratio is 0 and the model detects nothing.
        """
        counts = {True: Counter(), False: Counter()}
        bigram_counts = (
            bounded_sample(
                samples.select("sample", "is_random").dropna(),
                max_samples,
                "sample",
                "is_random",
            )
            .select(
                "is_random", F.explode(_encode_bigrams(F.col("sample"))).alias("pair")
            )
            .groupBy("is_random", "pair")
            .count()
        )
        for is_random, bigram, count in bigram_counts.collect():
            counts[is_random][bigram] = count
        if not all(counts.values()):
            return cls((0.0,) * len(ALPHABET) ** 2)
        probs = zip(
            _estimate_transition_probabilities(counts[True]),
            _estimate_transition_probabilities(counts[False]),
        )
        return cls(
            tuple(
                round(math.log(random_prob / identifier_prob), 3)
                for random_prob, identifier_prob in probs
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the mean log ratio over the bigrams in `token`: positive if it looks random, 0 if it has none."""
        # Spark constant-folds this expression. A list literal would be sent to the JVM one element at a time.
        ratio_lookup = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return let(
            _encode_bigrams(token),
            lambda bigrams: F.aggregate(
                bigrams, F.lit(0.0), lambda acc, bigram: acc + ratio_lookup[bigram]
            )
            / F.greatest(F.size(bigrams), F.lit(1)),
        )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_ratio: float = 0.7
) -> DataFrame:
    """Scan each row for secrets. Return `doc_id` and `spans`, an array of `kind`, `start`, `end` and `secret_start`.

    Offsets are zero-based code points, and `end` is exclusive. An assignment's span starts at its keyword, and
    `secret_start` marks its value. Spans are sorted by start, then by `KNOWN_SECRET_RULES` order. Every match
    of a known rule is reported. The model adds a `markov` span for each token with a log-likelihood ratio of at
    least `min_ratio` per character, unless a secret matched by a known rule starts with that token.

    Null or empty text has no spans. Each row is scanned independently and in full, so null ids and duplicate rows
    pass through, and empty input gives an empty result. Other columns are ignored.
    """
    known_spans = [
        _find_rule_spans(rule, rule_index)
        for rule_index, rule in enumerate(KNOWN_SECRET_RULES)
    ]
    tokens = _find_rule_spans(RANDOM_TOKEN_RULE, len(KNOWN_SECRET_RULES))
    random_spans = F.filter(
        tokens, lambda token: model.log_likelihood_ratio(token["value"]) >= min_ratio
    )
    spans = F.transform(
        let(F.sort_array(F.concat(*known_spans, random_spans)), _drop_known_tokens),
        lambda span: F.struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "secret_start")
            )
        ),
    )
    return docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id", spans.alias("spans")
    )


def generate_synthetic_samples(
    docs: DataFrame, max_documents: int = 300, max_pairs: int = 10_000
) -> DataFrame:
    """Generate up to `max_pairs` labelled samples per class from at most `max_documents` ids of an unlabelled corpus.

    Identifiers combine three corpus words using a common naming convention. Random strings are their digests
    in common key encodings: hexadecimal, base 36 and base 64.
    """
    sampled_ids = bounded_sample(docs.select("doc_id"), max_documents, "doc_id")
    sampled_docs = docs.join(F.broadcast(sampled_ids), "doc_id", "semi")
    triples = F.explode(
        chunks(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]+"), 0), 3)
    ).alias("words")
    return (
        bounded_sample(
            materialize(sampled_docs.select(triples).distinct()), max_pairs, "words"
        )
        .withColumn("digest", F.sha2(F.array_join("words", " "), 256))
        .select(
            _generate_identifier(F.col("words")).alias("identifier"),
            _generate_random_string(F.col("digest")).alias("random"),
        )
        .unpivot([], ["identifier", "random"], "kind", "sample")
        .select("sample", (F.col("kind") == "random").alias("is_random"))
    )


def _generate_identifier(words: Column) -> Column:
    camel_case = F.replace(F.initcap(F.array_join(words, " ")), F.lit(" "))
    number = F.pmod(F.xxhash64(words), F.lit(30_000)).cast("string")
    return _choose_by_hash(
        words,
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        F.upper(F.array_join(words, "_")),
        camel_case,
        F.concat(camel_case, number),
        F.concat_ws("_", words, number),
        F.concat_ws("-", number, words),
    )


def _generate_random_string(digest: Column) -> Column:
    base16 = F.substring(digest, 1, 32)
    base36 = F.concat(
        *(F.conv(F.substring(digest, start, 15), 16, 36) for start in (1, 16))
    )
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 32)
    return _choose_by_hash(
        digest,
        base16,
        F.upper(base16),
        base36,
        F.lower(base36),
        base64,
        F.translate(base64, "+/", "-_"),
    )


def _choose_by_hash(key: Column, *choices: Column) -> Column:
    return F.elt(F.pmod(F.hash(key), F.lit(len(choices))) + 1, *choices)


def _find_rule_spans(rule: SecretRule, rule_index: int) -> Column:
    """Find the spans in `text` that match `rule`. Offsets are the cumulative lengths of matches and their gaps."""
    pattern = F.lit(rule.pattern)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        ends = cumulative_sum(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = (
            F.regexp_extract_all("text", pattern, rule.group) if rule.group else matches
        )
        spans = F.transform(
            F.arrays_zip(matches, values, ends).cast(
                "array<struct<match: string, value: string, end: long>>"
            ),
            lambda match: F.struct(
                (match["end"] - F.length(match["match"])).alias("start"),
                F.lit(rule_index).alias("order"),
                match["end"].alias("end"),
                (match["end"] - F.length(match["value"])).alias("secret_start"),
                F.lit(rule.kind).alias("kind"),
                match["value"].alias("value"),
            ),
        )
        valid_spans = F.filter(
            spans, lambda span: F.length(span["value"]) >= rule.min_chars
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return let(F.regexp_extract_all("text", pattern, 0), build_spans)


def _drop_known_tokens(spans: Column) -> Column:
    """Drop tokens that are a prefix of a known secret. `spans` must be sorted so that the secret comes just before."""

    def should_keep(span: Column, index: Column) -> Column:
        preceding = F.array(
            *(
                F.get(spans, index - offset)
                for offset in range(1, len(KNOWN_SECRET_RULES) + 1)
            )
        )
        same_start = F.filter(
            preceding, lambda known_span: known_span["secret_start"] == span["start"]
        )
        is_covered = F.exists(
            same_start, lambda known_span: known_span["end"] >= span["end"]
        )
        return (span["kind"] != RANDOM_TOKEN_RULE.kind) | ~is_covered

    return F.filter(spans, should_keep)


def _encode_bigrams(token: Column) -> Column:
    """Encode each character bigram as an integer id, skipping those with a character outside `ALPHABET`."""

    def to_bigram_ids(codes: Column) -> Column:
        positions = F.filter(
            indices(F.size(codes) - 1), lambda i: (codes[i] >= 0) & (codes[i + 1] >= 0)
        )
        return F.transform(positions, lambda i: codes[i] * len(ALPHABET) + codes[i + 1])

    return let(
        F.transform(
            F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET)) - 1
        ),
        to_bigram_ids,
    )


def _estimate_transition_probabilities(bigram_counts: Counter) -> list[float]:
    """Estimate the transition probability of every character bigram.

    Estimates are interpolated with a Markov chain over `CHARACTER_CLASSES`, so that an unseen lowercase
    bigram, such as one from another language, is not treated as evidence of randomness.
    """
    class_ids = [
        class_id for class_id, chars in enumerate(CHARACTER_CLASSES) for _ in chars
    ]
    size, class_counts = len(ALPHABET), Counter()
    for bigram, count in bigram_counts.items():
        class_counts[class_ids[bigram // size], class_ids[bigram % size]] += count

    probs = []
    for first in range(size):
        total = sum(bigram_counts[first * size + second] for second in range(size))
        class_total = sum(
            class_counts[class_ids[first], class_id] + 1
            for class_id in range(len(CHARACTER_CLASSES))
        )
        for second in range(size):
            class_prob = (
                class_counts[class_ids[first], class_ids[second]] + 1
            ) / class_total
            class_prob /= len(CHARACTER_CLASSES[class_ids[second]])
            char_prob = (bigram_counts[first * size + second] + class_prob) / (
                total + 1
            )
            probs.append(
                CLASS_MODEL_WEIGHT * class_prob + (1 - CLASS_MODEL_WEIGHT) * char_prob
            )
    return probs
