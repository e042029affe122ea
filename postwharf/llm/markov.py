"""Distinguish random strings from identifiers with two character-level Markov chains, using Spark built-ins."""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    elt,
    explode,
    get,
    greatest,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sequence,
    sha2,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from postwharf.llm.expressions import let
from postwharf.llm.frames import sample_per_group, text_or_empty

TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Words common in source code identifiers, so the model can learn identifiers even if the corpus contains none.
CODE_WORDS = """
    abstract access account action adapter address api application array async attribute authentication backup base
    buffer builder button cache callback change check child class client column command component configuration
    connection container content context controller count create current data database default delete description
    device directory document download element enable environment error event exception export factory field file filter
    format function generate get global group handler header height helper history http image import index information
    input instance interface internal item java json key language layout length library limit line link list load
    local location login manager maximum memory message method model module name network new node notification number
    object option output package page parameter parent password path platform position process product project
    property provider public query queue read record reference remove request resource response result search security
    server service session set settings size source start state status storage stream string style system table task
    template test text thread time timeout token type update user utility validation value version view width window
    worker write
""".split()

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_",
    "-",
)
_START_SYMBOL = chr(ord("+") - 1)
_NUM_STATES = ord("z") - ord(_START_SYMBOL) + 1
_MIN_BACKOFF = 0.3
_BACKOFF_COUNT = 20


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each character transition, for random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    def table(self) -> Column:
        """Return the log ratios as a constant array column."""
        return split(
            lit(",".join(f"{ratio:.3g}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")


def log_likelihood_ratio(token: Column, table: Column) -> Column:
    """Compute a token's log-likelihood ratio in nats, random string versus identifier, from a model's ``table``."""
    return aggregate(
        _encode_transitions(token), lit(0.0), lambda acc, step: acc + table[step]
    )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit a model from the transition counts of all ``samples``, which have a ``token`` and an ``is_random`` label.

    Rows with nulls and characters outside the token alphabet are ignored. With no samples, all log ratios are 0.
    """
    token = regexp_replace("token", TOKEN_CHARACTER.replace("[", "[^"), "")
    transitions = samples.dropna(subset="is_random").select(
        "is_random", explode(_encode_transitions(token)).alias("step")
    )
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for is_random, step, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][_decode_transition(step)] = count
    random_probs = _estimate_transition_probabilities(counts[True])
    identifier_probs = _estimate_transition_probabilities(counts[False])
    pairs = map(_decode_transition, range(_NUM_STATES**2))
    return RandomnessModel(
        tuple(
            (
                math.log(random_probs[pair] / identifier_probs[pair])
                if pair in random_probs
                else 0
            )
            for pair in pairs
        )
    )


def build_labelled_tokens(
    documents: DataFrame,
    text_column: str = "text",
    max_documents: int = 200,
    num_synthetic: int = 14_000,
) -> DataFrame:
    """Build training samples for ``fit_randomness_model`` from a corpus with no labelled secrets.

    The positives are ``num_synthetic`` digests encoded in common key alphabets. The negatives are ``num_synthetic``
    identifiers built from ``CODE_WORDS``, plus more built from the words of at most ``max_documents`` texts, so that
    the corpus's own languages are not scored as random.
    """
    spark = documents.sparkSession
    texts = sample_per_group(
        documents.select(text_or_empty(text_column).alias("text")),
        lit(0),
        max_documents,
    )
    word_pattern = f"(?<!{TOKEN_CHARACTER})[A-Za-z][a-z]{{1,30}}(?!{TOKEN_CHARACTER})"
    corpus_words = regexp_extract_all("text", lit(word_pattern), 0)

    def chunk_into_triples(words: Column) -> Column:
        starts = sequence(lit(0), size(words), lit(3))
        return transform(
            starts,
            lambda start: array(*(get(words, start + offset) for offset in range(3))),
        )

    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    sampled_words = array(
        *(
            vocabulary[pmod(F.hash("id", lit(i)), lit(len(CODE_WORDS)))]
            for i in range(3)
        )
    )
    phrases = texts.select(explode(let(corpus_words, chunk_into_triples))).union(
        spark.range(num_synthetic).select(sampled_words)
    )
    phrases = phrases.toDF("words")
    identifiers = phrases.select(
        _generate_identifier(col("words")).alias("token"), lit(False).alias("is_random")
    )
    return identifiers.union(
        _generate_random_strings(spark, num_synthetic).withColumn(
            "is_random", lit(True)
        )
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each character transition as an integer, including the transition from the start state."""
    states = transform(
        split(token, ""),
        lambda character: greatest(F.ascii(character) - ord(_START_SYMBOL), lit(0)),
    )

    def to_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return let(states, to_transitions)


def _decode_transition(step: int) -> tuple[str, str]:
    prev_state, next_state = divmod(step, _NUM_STATES)
    return chr(ord(_START_SYMBOL) + prev_state), chr(ord(_START_SYMBOL) + next_state)


def _estimate_transition_probabilities(counts: Counter) -> dict[tuple[str, str], float]:
    """Estimate transition probabilities, smoothed with character-class backoff to avoid overpenalizing unseen words."""
    class_of = {
        character: char_class
        for char_class in (_START_SYMBOL, *_CHARACTER_CLASSES)
        for character in char_class
    }
    state_counts = Counter()
    class_counts = Counter()
    class_pair_counts = Counter()
    for (prev_char, next_char), count in counts.items():
        state_counts[prev_char] += count
        class_counts[class_of[prev_char]] += count
        class_pair_counts[class_of[prev_char], class_of[next_char]] += count

    def estimate_probability(prev_char: str, next_char: str) -> float:
        class_prob = (
            class_pair_counts[class_of[prev_char], class_of[next_char]] + 1
        ) / (class_counts[class_of[prev_char]] + len(_CHARACTER_CLASSES))
        backoff = max(
            _BACKOFF_COUNT / (_BACKOFF_COUNT + state_counts[prev_char]), _MIN_BACKOFF
        )
        empirical_prob = counts[prev_char, next_char] / max(state_counts[prev_char], 1)
        return (1 - backoff) * empirical_prob + backoff * class_prob / len(
            class_of[next_char]
        )

    return {
        (prev_char, next_char): estimate_probability(prev_char, next_char)
        for prev_char in class_of
        for next_char in "".join(_CHARACTER_CLASSES)
    }


def _choose_by_index(index: Column, *choices: Column) -> Column:
    return elt(pmod(index, lit(len(choices))).cast("int") + 1, *choices)


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    digest = sha2(col("id").cast("string"), 256)
    base64 = substring(F.base64(unhex(digest)), 1, 40)
    base62 = translate(base64, "+/", "")
    hexadecimal = substring(digest, 1, 40)
    encodings = (
        hexadecimal,
        upper(hexadecimal),
        base64,
        translate(base64, "+/", "-_"),
        base62,
    )
    return spark.range(count).select(
        _choose_by_index(col("id"), *encodings, upper(base62), lower(base62)).alias(
            "token"
        )
    )


def _generate_identifier(words: Column) -> Column:
    """Join the words in a common naming style, occasionally adding a number or date or returning a separator line."""
    phrase = lower(array_join(words, " "))
    number = pmod(xxhash64(words), lit(9000)).cast("int")
    flat = translate(phrase, " ", "")
    pascal = translate(initcap(phrase), " ", "")
    snake, kebab, path = (translate(phrase, " ", separator) for separator in "_-/")
    camel = concat(substring(flat, 1, 1), substr(pascal, lit(2)))
    date = date_add(lit("2000-01-01").cast("date"), number).cast("string")
    separator_line = repeat(
        _choose_by_index(
            number, lit("-"), lit("_"), lit("/"), lit("+"), substring(flat, 1, 1)
        ),
        16,
    )
    rare_styles = (
        concat_ws("-", kebab, date),
        concat_ws("_v", snake, number % 12),
        concat(camel, number % 100),
        separator_line,
    )
    common_styles = (
        flat,
        initcap(flat),
        upper(flat),
        camel,
        pascal,
        snake,
        upper(snake),
        kebab,
        path,
    )
    return _choose_by_index(
        F.hash(words),
        *common_styles,
        _choose_by_index(F.hash(words, lit(1)), *rare_styles),
    )
