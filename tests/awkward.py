"""Small input tables covering edge cases. All rows, valid or malformed, are synthetic."""

import math
from itertools import count, cycle
from random import Random

from grovecast.sources.schemas import SENSOR_READINGS

_random = Random(7)
_ids = count(2**40)
INT_MAX = 2**31 - 1

VALID_TIMES = [
    "2024-01-01 00:00:00",
    "2024-01-02 08:30:00",
    "2024-01-03 08:30:59",
    "2024-01-04 08:31:00",
    "2024-02-29 23:59:59",
    "2024-03-10 02:30:00",
    "2024-11-03 01:45:00",
    "1582-10-10 12:00:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
INVALID_TIMES = [
    None,
    "",
    "2024-06-31 10:00:00",
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:60:00",
    "2024-01-01 10:00:60",
    "2024-01-01 10:00:00 ",
    "2024-01-01 10:00:00\n",
    "2024-01-01 10:00:00.5",
    "2024-01-01T10:00:00",
    "2024-1-1 10:00:00",
    "2024-01-01",
    "0000-01-01 10:00:00",
    "２０２４-01-01 10:00:00",
]
VALID_DATES = [
    "2020-02-29",
    "2020-12-25",
    "2020-12-27",
    "2020-12-28",
    "2020-12-31",
    "2021-01-01",
    "2021-1-2",
    "2021-01-28",
    "2021-03-07",
    "2021-3-7",
    "2023-12-01",
    "2023-03-05",
]
INVALID_DATES = [
    None,
    "",
    "2021-02-30",
    "2021-13-01",
    "2021-04",
    "21-03-07",
    "12021-03-07",
    "2021-003-07",
    "0000-01-01",
    "07.03.2021",
    " 2021-03-07",
    "2021-03-07\n",
    "2021-03-07 00:00:00",
]
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = [
    " padded ",
    " ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "#comment",
    "null",
    "__unknown",
    "café",
    "café",
    "x" * 5000,
    "Ａ",
    "\U0001f33f",
]


def _make_traffic_rows() -> tuple[list, list]:
    def make_row(time: str) -> tuple:
        return (
            time,
            _random.randrange(2),
            _random.randrange(3),
            _random.choice(["NB", "NB", "SB"]),
        )

    seen = [make_row(time) for time in VALID_TIMES * 8 + INVALID_TIMES]
    seen += [
        (VALID_TIMES[0], 1, 1, name)
        for name in [*EDGE_CASE_NAMES, "nb", "NB ", "", None]
    ]
    seen += [
        (VALID_TIMES[1], None, 1, "NB"),
        (VALID_TIMES[1], 1, None, "NB"),
        (None,) * 4,
    ]
    train = [(next(_ids), *row, _random.randrange(-1, 101)) for row in seen]
    train += [
        (next(_ids), VALID_TIMES[2], 1, 1, name, None) for name in ("NB", "untargeted")
    ]
    train += train[:5] + train[:1] * 40
    unseen = [(VALID_TIMES[3], 1, 1, "new"), (VALID_TIMES[3], -INT_MAX, INT_MAX, "NB")]
    unseen += [
        make_row("2024-07-06 17:40:00"),
        ("", 1, 1, "new"),
        ("", 1, 1, "untargeted"),
    ]
    return train, [(next(_ids), *row) for row in seen[60:] + unseen]


def _make_retail_rows() -> tuple[list, list]:
    def make_row(date: str) -> tuple:
        store = _random.choice(["Quillo's Corner", "Quillo's Corner", "Depot"])
        return (
            date,
            _random.choice(["Here", "There", "", None]),
            store,
            _random.choice("ABC"),
        )

    seen = [make_row(date) for date in VALID_DATES * 8 + INVALID_DATES]
    names = [*EDGE_CASE_NAMES, "Quillo's Corner ", "QUILLO'S CORNER", "", None]
    seen += [(date, name, name, "A") for date, name in zip(cycle(VALID_DATES), names)]
    seen += [
        (date, "Here", "Depot", name) for date, name in zip(cycle(VALID_DATES), names)
    ]
    train = [(next(_ids), *row, _random.choice([-3, 0, 5, 20, 20, 70])) for row in seen]
    train += [
        (next(_ids), "2021-08-01", "Here", "Depot", "cancels out", n) for n in (4, -4)
    ]
    train += [
        (next(_ids), "2020-09-01", "Here", "Depot", "overflows", INT_MAX)
        for _ in range(3)
    ]
    train += [(next(_ids), "2022-05-05", "Here", "Depot", "untargeted", None)]
    train += train[:5] + train[:1] * 40
    unseen = [("2024-1-1", "New", "new", "A"), ("2024-06-01", "New", "Depot", "new")]
    return train, [(next(_ids), *row) for row in seen[80:] + unseen]


def make_sequence_readings(
    sequence: int, subject: int | None = 1, steps=range(30)
) -> list[tuple]:
    """Generate readings in which channel 2 encodes the parity of the sequence ID.

    Channel 0 is constant, channel 1 has a large offset, and the others have many ties.
    """

    def make_channel_values() -> list[float]:
        noise = [_random.randrange(-8, 9) / 4 for _ in range(12)]
        return [0.1, 1e5 + noise[0], noise[1] + 6 * (sequence % 2), *noise[2:]]

    return [(sequence, subject, step, *make_channel_values()) for step in steps]


def replace_values(reading: tuple, **overrides) -> tuple:
    """Return a copy of the reading with the given column values replaced."""
    return tuple(
        overrides.get(name, value)
        for name, value in zip(SENSOR_READINGS.names, reading)
    )


def as_line(reading: tuple) -> str:
    """Format the reading as a line of an uploaded CSV file."""
    return ",".join("" if value is None else str(value) for value in reading)


def _make_sensor_readings() -> list[tuple]:
    def vary_first_reading(sequence: int, *variants: dict) -> list[tuple]:
        first, *rest = make_sequence_readings(sequence, subject=sequence % 3)
        return [replace_values(first, **variant) for variant in variants] + rest

    rows = [
        *vary_first_reading(1, {}),
        *vary_first_reading(2, {}) * 3,
        *vary_first_reading(3),
        *vary_first_reading(4, {}, {"sensor_03": 99.0}),
        *vary_first_reading(5, {}, {"subject": 77}),
        *vary_first_reading(6, {"sensor_03": math.nan}, {"sensor_03": math.nan}),
        *vary_first_reading(7, {"sensor_03": None}, {"sensor_03": None}),
        *vary_first_reading(8, {"sensor_04": math.nan}),
        *vary_first_reading(9, {"sensor_04": None}),
        *vary_first_reading(10, {"sensor_12": -math.inf, "sensor_05": math.inf}),
        *vary_first_reading(11, {}, {"step": None}),
        *vary_first_reading(12, {"step": -1}),
        *vary_first_reading(13, {"sensor_04": 0.0}, {"sensor_04": -0.0}),
        *vary_first_reading(14, {"subject": None}),
        *vary_first_reading(
            15, {"sensor_03": None}, {"sensor_03": math.nan}, {"sensor_03": math.inf}
        ),
        *make_sequence_readings(16, steps=range(400)),
        *make_sequence_readings(17, steps=list(range(30)) * 3),
        *make_sequence_readings(18, subject=None),
        *make_sequence_readings(19, steps=[5]),
        *[replace_values(row, sensor_06=None) for row in make_sequence_readings(20)],
        *[
            row
            for sequence in range(21, 30)
            for row in make_sequence_readings(sequence, subject=sequence // 2)
        ],
        *make_sequence_readings(-(2**63)),
    ]
    _random.shuffle(rows)
    return rows


def _make_sensor_labels() -> list[tuple]:
    valid_labels = [
        (sequence, sequence % 2) for sequence in [*range(1, 22), 2, 16, 16, 28, 29]
    ]
    conflicting_or_invalid = [
        (22, 0),
        (22, 1),
        (23, None),
        (24, -1),
        (25, 1),
        (25, None),
        (26, 1),
        (26, -1),
    ]
    return [*valid_labels, *conflicting_or_invalid, (900, 1), (901, None)]


def _make_sensor_lines() -> list[tuple]:
    valid_reading = make_sequence_readings(100)[0]
    valid_values = [
        "1",
        "-.5",
        "2.",
        "1.5E-03",
        "+7",
        "  3.5 ",
        "1e-999",
        "0" * 40,
        "9" * 30,
    ]
    invalid_values = [
        "",
        " ",
        '"1"',
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1_0",
        "\t1",
        "1 2",
    ]
    invalid_values += [".", "+", "1e", "٣", "--1"]
    valid_keys = [{"step": "+007"}, {"step": -INT_MAX - 1}, {"subject": 2**63 - 1}]
    invalid_keys = [
        {"step": INT_MAX + 1},
        {"subject": 2**63},
        {"step": " 1"},
        {"step": "1.0"},
    ]
    invalid_keys += [{"sequence": ""}, {"sequence": "x", "sensor_00": "x"}]

    header = ",".join(SENSOR_READINGS.names)
    lines = [
        as_line(replace_values(valid_reading, sensor_12=text))
        for text in valid_values + invalid_values
    ]
    lines += [
        as_line(replace_values(valid_reading, sensor_00=text))
        for text in valid_values + invalid_values
    ]
    lines += [
        as_line(replace_values(valid_reading, **keys))
        for keys in valid_keys + invalid_keys
    ]
    lines += [
        as_line(valid_reading) + suffix
        for suffix in (",", ",more,fields", ",out of sequence")
    ]
    lines += [
        header,
        header,
        header.upper(),
        "",
        "," * 15,
        "1" * 20_000,
        as_line(valid_reading[:15]),
    ]
    lines += [as_line(valid_reading).replace(",", ";")]
    lines += map(
        as_line,
        make_sequence_readings(101) * 2
        + make_sequence_readings(102)
        + make_sequence_readings(103, steps=range(29)),
    )
    lines += map(
        as_line,
        make_sequence_readings(104, steps=range(45))
        + make_sequence_readings(105, steps=[*range(29), 3]),
    )
    _random.shuffle(lines)
    rows = [
        (next(_ids), filename, line)
        for filename, line in zip(cycle(["a.csv", "A.csv "]), lines)
    ]
    return [*rows, (next(_ids), "only a header.csv", header)]


TABLES = dict(
    zip(
        ("traffic_train", "traffic_score", "retail_train", "retail_score"),
        _make_traffic_rows() + _make_retail_rows(),
    ),
    sensor_train=_make_sensor_readings(),
    sensor_labels=_make_sensor_labels(),
    sensor_score_lines=_make_sensor_lines(),
)
