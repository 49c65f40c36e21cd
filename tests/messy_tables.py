"""Generate source tables with many missing values, ties, duplicates and edge cases.

All rows are synthetic test data, including the deliberately malformed CSV lines.
"""

import random
from datetime import date

from segmentry.sources.schemas import LOOKUPS
from tests.support import NAN

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "NA",
        "null",
        "None",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
        "end\\",
    ),
    *(
        "tab\there",
        "two\nlines",
        "crlf\r\nhere",
        "#note",
        "caf\u00e9",
        "cafe\u0301",
        "\U0001f3e0",
    ),
    "x" * 12_000,
]


def generate_messy_tables(seed: int = 7) -> dict[str, list]:
    """Return generated rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    lookups = {
        name: [(1, "One"), (2, "one "), (3, None), (4, ""), (9, "Unused")]
        for name in LOOKUPS
    }
    lookups["propertylandusetype"] = [
        (261, "House"),
        (262, "house"),
        (263, "House"),
        (266, None),
    ]
    return {
        **lookups,
        "properties_2017": _generate_listings(rng),
        "predictions_2017": _generate_transactions(rng),
        "shoppers": _generate_shoppers(rng),
        "shopper_csv_lines": _generate_csv_lines(rng),
        "flowers": _generate_flowers(rng),
    }


def _maybe_missing(rng: random.Random, value, missing_rate: float = 0.08):
    if rng.random() >= missing_rate:
        return value
    return NAN if isinstance(value, float) and rng.random() < 0.5 else None


def _skewed_parcel_id(rng: random.Random) -> int:
    """Return a parcel ID that exceeds 32 bits, with one hot key in a third of the draws."""
    return 2**33 + (0 if rng.random() < 1 / 3 else rng.randrange(400))


def _generate_listings(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-50, 5000), 900):
        values = {
            "latitude": rng.uniform(33e6, 35e6),
            "longitude": rng.uniform(-119e6, -117e6),
            "bedroomcnt": rng.choice([0.0, 2.0, 3.0, 3.0, 4.0, 4.0, 6.0, 15.0, 16.0]),
            "bathroomcnt": rng.choice([0.0, 1.0, 2.0, 2.0, 2.5, 4.0, 6.5]),
            "calculatedfinishedsquarefeet": rng.choice(
                [0.0, 400.0, 401.0, 1800.0, 4000.0, 25000.0, 25001.0]
                + [float(rng.randrange(500, 7000))] * 12
            ),
            "lotsizesquarefeet": float(round(rng.lognormvariate(9, 1), -3)),
            "taxvaluedollarcnt": round(rng.lognormvariate(12, 1))
            + rng.choice([0.125, 0.375]),
            "fips": rng.choice(
                [6037.0] * 6 + [6059.0, 6059.0, 6111.0, 6040.0, 0.0, 6200.0]
            ),
            "regionidzip": rng.choice(
                [96001.0, 96001.0, 96001.7, 96002.0, 96e3 + rng.randrange(60)]
            ),
            "unitcnt": rng.choice([0.0, 1.0, 1.0, 1.0, 2.0, NAN]),
            "yearbuilt": float(rng.randrange(1900, 2020)),
            "censustractandblock": 6.0371e13 + rng.randrange(10**6),
            "finishedsquarefeet12": float(rng.randrange(3000)),
            "buildingqualitytypeid": _maybe_missing(
                rng, float(rng.randrange(1, 13)), 0.35
            ),
            "propertyzoningdesc": rng.choice(EDGE_CASE_TEXTS),
            "propertylandusetypeid": rng.choice(
                [261, 261, 261, 262, 263, 266, 279, 300]
            ),
            "airconditioningtypeid": _maybe_missing(rng, rng.randrange(1, 7), 0.7),
            "heatingorsystemtypeid": rng.randrange(1, 7),
        }
        missing_rate = 0.7 if rng.random() < 0.08 else 0.03
        masked_values = {
            name: _maybe_missing(rng, value, missing_rate)
            for name, value in values.items()
        }
        rows.append({"id": row_id, "parcelid": _skewed_parcel_id(rng), **masked_values})
    return rows


def _generate_transactions(rng: random.Random) -> list[tuple]:
    dates = [date(2016, 12, 31), date(2017, 1, 1), date(2017, 6, 30), date(2017, 7, 1)]
    dates += [date(2017, 12, 31), date(2018, 1, 1)]
    rows = []
    for _ in range(1200):
        error = rng.choice([0.0, 0.25, rng.gauss(0, 1), *[rng.gauss(0.01, 0.05)] * 5])
        rows.append(
            (
                _skewed_parcel_id(rng),
                _maybe_missing(rng, error),
                _maybe_missing(rng, rng.choice(dates)),
            )
        )
    return rows + rows[:100]


def _generate_shoppers(rng: random.Random) -> list[tuple]:
    genders = (
        ["Female"] * 4
        + ["Male"] * 4
        + ["female", "Female ", "", 'Other, "x"', "F\u00e9m"]
    )
    rows = []
    for customer_id in rng.sample(range(2**40), 400):
        features = (
            rng.randrange(119),
            round(rng.lognormvariate(4, 0.6)),
            rng.randrange(1, 13) * 8,
        )
        if rng.random() < 1 / 3:
            features = (35, 65, 64)
        rows.append(
            (
                customer_id,
                *(_maybe_missing(rng, v) for v in (rng.choice(genders), *features)),
            )
        )
    return rows


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    numbers = ["7", "34.0", '"58"', "-3", "007", "", '""'] * 6
    numbers += [
        "1.5",
        "1.00",
        " 4",
        "+4",
        "1e2",
        "\u0663",
        "2147483648",
        "9" * 25,
        '"5',
        '5"',
    ]
    genders = ["Female", " Male ", "", '"a,b"', '"say ""hi"""', '""""', 'x"y', '"a"b']
    lines = [
        "",
        "customer_id,gender,age,annual_income,spending_score",
        "1;Male;2;3;4",
        ",,,,",
        " ",
    ]
    for _ in range(300):
        fields = [rng.choice(numbers), rng.choice(genders), *rng.choices(numbers, k=4)]
        lines.append(",".join(fields[: rng.choice([4, 6, *[5] * 8])]))
    return [
        (line_id, f"export{line_id % 3}.csv", line)
        for line_id, line in enumerate(lines)
    ]


def _generate_flowers(rng: random.Random) -> list[tuple]:
    rows = []
    for flower_id in range(300):
        size, species = rng.choice(
            [(1, "small"), (4, "medium"), (5, "large"), (5, "Large ")]
        )
        features = (
            _maybe_missing(rng, round(rng.gauss(size, 0.4), 1)) for _ in range(4)
        )
        rows.append((flower_id, *features, _maybe_missing(rng, species)))
    return rows
