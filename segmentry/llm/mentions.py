"""Finding e-mail addresses, IP addresses, card numbers and phone numbers, with SQL functions only.

Positions count code points from 0, and ends are exclusive.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    decode,
    encode,
    exists,
    forall,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from segmentry.llm.arrays import let_bind, prefix_scan

ColumnTransform = Callable[[Column], Column]


def _always_true(_: Column) -> Column:
    return lit(True)


@dataclass(frozen=True)
class EntityType:
    """A kind of protected entity: the leftmost non-overlapping matches that pass ``is_valid``.

    ``identity`` makes the spellings of one entity equal. ``may_occur`` is a cheap test that spares
    most texts the search; it must hold for every text that has a match.
    """

    name: str
    pattern: str
    is_valid: ColumnTransform = _always_true
    identity: ColumnTransform = lower
    may_occur: ColumnTransform = _always_true


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_valid_card_number(match: Column) -> Column:
    def luhn_term(character: Column, from_right: Column) -> Column:
        value = character.cast("int") * (from_right % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(match)), ""), luhn_term)
    total = aggregate(terms, lit(0), lambda a, b: a + b)
    return when(
        length(_extract_digits(match)).between(13, 19), total % 10 == 0
    ).otherwise(False)


def _is_valid_ipv4(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


# The look-behinds and possessive quantifiers change no match. They keep the search linear, and off
# the stack, on very long runs of letters or digits.
PII_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        may_occur=lambda text: text.contains("@"),
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
        may_occur=lambda text: text.rlike(r"[0-9]\."),
    ),
    EntityType(
        "card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number, _extract_digits
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
        _extract_digits,
        may_occur=lambda text: text.contains("+"),
    ),
)


def has_mention(text: Column, kinds: Sequence[EntityType] = PII_ENTITY_TYPES) -> Column:
    """Whether a text that is not null mentions any protected entity. The answer is never null."""
    tests = (
        kind.may_occur(text)
        & exists(_extract_matches(text, kind.pattern), kind.is_valid)
        for kind in kinds
    )
    return coalesce(reduce(operator.or_, tests), lit(False))


def find_mentions(
    text: Column, kinds: Sequence[EntityType] = PII_ENTITY_TYPES
) -> Column:
    """The ``start, end, kind, entity`` of each mention, by start. Different kinds may overlap."""

    def of_kind(kind: EntityType) -> Column:
        def describe(match: Column) -> Column:
            entity = concat(lit(f"{kind.name}:"), kind.identity(match["value"]))
            return span(
                match["start"], match["end"], kind=lit(kind.name), entity=entity
            )

        valid = F.filter(
            find_match_spans(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        return when(kind.may_occur(text), transform(valid, describe)).otherwise(array())

    return sort_array(concat(*map(of_kind, kinds)))


def find_match_spans(text: Column, pattern: str) -> Column:
    """The ``start, end, value`` of each match of a pattern that never matches empty text."""

    def place(matches: Column) -> Column:
        skipped = F.slice(split(text, pattern), 1, size(matches))
        steps = zip_with(
            skipped, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches,
            prefix_scan(steps, operator.add),
            lambda match, end: span(end - length(match), end, value=match),
        )

    return let_bind(_extract_matches(text, pattern), place)


def span(start: Column, end: Column, **fields: Column) -> Column:
    """A struct of a start, an end and further named fields."""
    named = {"start": start, "end": end} | fields
    return struct(*(value.alias(name) for name, value in named.items()))


def gaps_between(text: Column, spans: Column) -> Column:
    """The ``start, end, value`` of the text before each of the sorted spans, and after the last.

    Where a span overlaps an earlier one, the gap before it is empty.
    """

    # Four bytes per code point let a part be cut out without walking the text up to it.
    def cut(wide: Column, start: Column, end: Column) -> Column:
        part = substring(wide, 4 * start + 1, 4 * greatest(end - start, lit(0)))
        byte_order_mark = lit(b"\x00\x00\xfe\xff")
        return span(start, end, value=decode(concat(byte_order_mark, part), "UTF-32"))

    starts = concat(array(lit(0)), prefix_scan(spans["end"], greatest))
    ends = concat(spans["start"], array(length(text)))
    return let_bind(
        encode(text, "UTF-32"),
        lambda wide: zip_with(starts, ends, lambda start, end: cut(wide, start, end)),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)
