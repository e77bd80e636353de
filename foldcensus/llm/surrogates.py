"""Pseudonymize PII with synthetic values of the same kind, using only built-in Spark expressions.

Each entity's surrogate is derived from an HMAC of its identity, so all its mentions in the corpus
get the same value, which cannot be reproduced without the secret. A candidate that collides with a
real entity in the corpus or with another entity's surrogate is rejected and regenerated.
"""

import hashlib
import hmac
import string
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    format_string,
    initcap,
    inline,
    isnull,
    length,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from foldcensus.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from foldcensus.llm import entities

# Alphabets for the even and odd positions of a synthetic word: consonants and vowels, where the
# script has them. Unlisted scripts fall back to Latin.
_LETTERS = {
    "Latin": ("bcdfghjklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфхш", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιοω"),
    "Arabic": ("بتجحدرسعفقكلمن", "اوي"),
    "Hebrew": ("בגדזחטלסקרשת", "אוי"),
    "Han": ("王李张刘陈杨黄赵吴周", "伟芳娜敏静丽强磊军洋"),
    "Hangul": ("김이박최정강조윤장임", "민서준지현우영수은호"),
}
# Short formats can exhaust their value space. Each time an entity fails this many attempts, its
# candidates grow by one character or, for IP addresses, switch to IPv6.
_DRAWS_PER_WIDTH = 8
_ENTITY_KEYS = ["kind", "identity"]


def replace_entities(docs: DataFrame, secret: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``n_replaced``, the number of mentions.

    Covers names; street, email and IP addresses; phone, card, bank account and US social security
    numbers; and credentials. Surrogates preserve script, case and separators, as well as a name's
    gender, an IP address's version, a card's network and an account's country. Cards and accounts
    get valid check digits. Distinct entities get distinct surrogates, with collisions resolved in
    favor of the smaller identity. Given names are permuted among themselves.

    Rows are rewritten regardless of id, and duplicate rows get identical output. Null, empty and
    entity-free texts pass through unchanged without a shuffle. Empty input produces empty output.
    Values derived from ``secret`` appear in query plans, so treat Spark logs as equally sensitive.
    """
    may_contain_pii = entities.may_contain_entities(col("text"))
    docs = docs.withColumn("n_replaced", lit(0))
    split_docs = _split_at_mentions(docs.filter(may_contain_pii))
    mentions = split_docs.select(
        "serial", posexplode("mentions").alias("place", "mention")
    )
    replacements = (
        _build_replacements(
            checkpoint_to_parquet(entities.classify_mentions(mentions)), secret
        )
        .groupBy("serial")
        .agg(collect_list(struct("place", "replacement")).alias("replacements"))
    )
    rewritten_row = (
        col("row")
        .withField("text", _reassemble_text())
        .withField("n_replaced", size("new"))
    )
    return (
        split_docs.join(replacements, "serial", "left")
        .withColumn("new", coalesce("replacements", array()))
        .select(inline(array(rewritten_row)))
        .union(docs.filter(~may_contain_pii))
    )


def _split_at_mentions(docs: DataFrame) -> DataFrame:
    """Split each text into ``mentions`` and surrounding ``gaps``, keyed by a unique ``serial``."""
    docs_with_pattern = docs.select(
        struct("*").withField("text", lit("")).alias("row"),
        "text",
        entities.mention_pattern(col("text")).alias("pattern"),
    )
    split_docs = docs_with_pattern.select(
        monotonically_increasing_id().alias("serial"),
        "row",
        regexp_extract_all("text", col("pattern"), 0).alias("mentions"),
        split("text", col("pattern")).alias("gaps"),
    )
    return checkpoint_to_parquet(split_docs)


def _reassemble_text() -> Column:
    """Interleave ``gaps`` with the ``new`` values, falling back to the original ``mentions``."""

    def keep_original(position: Column) -> Column:
        return struct(
            position.alias("place"), col("mentions")[position].alias("replacement")
        )

    positions = transform("mentions", lambda _, position: position)
    originals = transform(array_except(positions, col("new.place")), keep_original)
    values = sort_array(concat("new", originals))["replacement"]
    parts = zip_with("gaps", values, lambda gap, value: concat_ws("", gap, value))
    return array_join(parts, "")


def _build_replacements(mentions: DataFrame, secret: bytes) -> DataFrame:
    is_given_name = col("kind") == "given_name"
    surrogates = _assign_unique_surrogates(
        mentions.filter(~is_given_name).select(_ENTITY_KEYS), secret
    )
    body = (
        when(is_given_name, _given_name_cycle(secret)[col("body")])
        .when(col("kind") == "ip_address", col("surrogate"))
        .otherwise(_match_format(col("body"), col("surrogate")))
    )
    joined = mentions.join(surrogates, _ENTITY_KEYS, "left")
    return joined.select(
        "serial", "place", concat("lead", body, "tail").alias("replacement")
    )


def _assign_unique_surrogates(mentions: DataFrame, secret: bytes) -> DataFrame:
    """Assign each entity its first candidate that is neither a real value nor already in use."""
    pending = checkpoint_to_parquet(mentions.distinct())
    real_values = pending.withColumn("surrogate", col("identity"))
    collision_window = Window.partitionBy("kind", "surrogate").orderBy("identity")
    # Reject surnames that could be mistaken for a given name, or a shorter surname plus a suffix.
    is_ambiguous = (col("kind") == "surname") & (
        initcap("surrogate").isin(entities.ALL_GIVEN_NAMES)
        | col("surrogate").rlike(f"{entities.SURNAME_ENDING}$")
    )
    is_accepted = (
        isnull("owner") & ~is_ambiguous & (row_number().over(collision_window) == 1)
    )
    assigned_dfs = []
    for attempt in count():
        reserved = reduce(DataFrame.union, assigned_dfs, real_values).toDF(
            "kind", "owner", "surrogate"
        )
        seed = _hmac(secret, concat_ws(" ", *_ENTITY_KEYS, lit(str(attempt))))
        candidates = pending.withColumn("seed", seed).withColumn(
            "surrogate", _generate_surrogate(attempt // _DRAWS_PER_WIDTH)
        )
        checked = candidates.join(reserved, ["kind", "surrogate"], "left")
        checked, n_pending = checkpoint_with_metrics(
            checked.select(*_ENTITY_KEYS, "surrogate", is_accepted.alias("wins")),
            count_if(~col("wins")),
        )
        assigned_dfs.append(checked.filter("wins").drop("wins"))
        if not n_pending:
            return reduce(DataFrame.union, assigned_dfs)
        pending = checked.filter(~col("wins")).select(_ENTITY_KEYS)


def _hmac(secret: bytes, message: Column) -> Column:
    """Compute a hex-encoded HMAC-SHA-256 (RFC 2104), keyed with the digest of ``secret``."""
    key = hashlib.sha256(secret).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, digest), 256)


def _generate_surrogate(extra_chars: int) -> Column:
    """Generate a value from ``seed`` in the format of ``identity``, padded by ``extra_chars``."""
    kind, identity = col("kind"), col("identity")

    def random_int(bound: Column | int, position: Column | int) -> Column:
        return pmod(xxhash64("seed", lit(position)), lit(bound)).cast("int")

    def randomize_character(character: Column, position: Column) -> Column:
        def get_alphabet(script: str) -> Column:
            return lit(list(_LETTERS[script]))[position % 2]

        alphabet = (
            when((kind == "phone") & (position == 0), string.digits[2:])
            .when((kind == "street_address") & (position == 0), string.digits[1:])
            .when(character.rlike(r"\p{N}"), string.digits)
            .when(~character.rlike(r"\p{L}"), character)
            .when((kind == "secret") & identity.rlike("^[0-9a-f]+$"), "abcdef")
            .when(kind == "secret", string.ascii_lowercase)
        )
        for script in _LETTERS:
            alphabet = alphabet.when(
                character.rlike(rf"\p{{Is{script}}}"), get_alphabet(script)
            )
        alphabet = alphabet.otherwise(get_alphabet("Latin"))
        return substring(alphabet, random_int(length(alphabet), position) + 1, 1)

    pad_char = (
        when(kind.isin("surname", "email"), substring(identity, 1, 1))
        .when(kind == "street_address", substring(identity, -1, 1))
        .otherwise("0")
    )
    template = concat(identity, repeat(pad_char, extra_chars))
    randomized = array_join(transform(split(template, ""), randomize_character), "")
    issuer = substring(identity, 1, 2)
    ipv4 = concat_ws(
        ".", random_int(223, 0) + 1, *(random_int(256, i) for i in (1, 2, 3))
    )
    ipv6 = format_string(
        "2001:db8" + 6 * ":%x", *(random_int(1 << 16, i) for i in range(6))
    )
    return (
        when(kind == "card", _card_number(issuer, substr(randomized, lit(4))))
        .when(kind == "iban", _iban(issuer, substr(randomized, lit(5))))
        .when(
            (kind == "ip_address") & (identity.contains(":") | (extra_chars > 0)), ipv6
        )
        .when(kind == "ip_address", ipv4)
        .otherwise(randomized)
    )


def _card_number(network: Column, account: Column) -> Column:
    check_digit = (10 - entities.luhn_sum(concat(network, account, lit("0")))) % 10
    return concat(network, account, check_digit.cast("string"))


def _iban(country: Column, account: Column) -> Column:
    check_digits = 98 - entities.iban_remainder(concat(country, lit("00"), account))
    return format_string("%s%02d%s", country, check_digits, account)


def _match_format(body: Column, surrogate: Column) -> Column:
    """Apply the case and separators of ``body`` to the letters and digits of ``surrogate``."""

    def make_state(output: Column, remaining: Column) -> Column:
        return struct(output.alias("done"), remaining.alias("left"))

    def step(acc: Column, character: Column) -> Column:
        output, remaining = acc["done"], acc["left"]
        next_char = substring(remaining, 1, 1)
        next_char = when(character.rlike(r"\p{Lu}"), upper(next_char)).otherwise(
            next_char
        )
        return when(
            character.rlike(r"[\p{L}\p{N}]"),
            make_state(concat(output, next_char), substr(remaining, lit(2))),
        ).otherwise(make_state(concat(output, character), remaining))

    initial_state = make_state(lit(""), regexp_replace(surrogate, r"[^\p{L}\p{N}]", ""))
    characters = split(body, "")
    return aggregate(
        characters, initial_state, step, lambda acc: concat(acc["done"], acc["left"])
    )


def _given_name_cycle(secret: bytes) -> Column:
    """Map each given name to the next with the same script and gender, cycling in HMAC order."""
    successors = {}
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(secret, name.encode(), "sha256")
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1]))
    return map_from_arrays(lit(list(successors)), lit(list(successors.values())))
