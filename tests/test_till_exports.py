"""Test till line parsing against a pure-Python reference parser. The corrupted lines are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from matinee.plans.chain import Workspace
from matinee.plans.sales import ticket_sales_load
from matinee.sources.inputs import create_literal_df
from matinee.sources.till_exports import SALE_FIELDS, parse_till_lines
from tests.helpers import to_sorted_tuples

VALID_LINES = (
    "12,2020-02-29,Adult,7,81.20",
    "999999999999999999,0001-12-31,Child,9223372036854775807,99999999.99",
    "0, 2021-10-30 ,, -0.5 ,-99999999.994",
)


def matched(pattern, text):
    if not re.fullmatch(pattern, text):
        raise ValueError(text)
    return text


def number(text, unit, min_value, max_value):
    value = Decimal(matched(r"-?[0-9]+(\.[0-9]+)?", text)).quantize(
        Decimal(unit), ROUND_HALF_UP, Context(99)
    )
    if not min_value <= value <= max_value:
        raise ValueError(text)
    return value


def parse_line_in_python(line):
    parsers = (
        lambda text: int(matched("[0-9]{1,18}", text)),
        lambda text: date.fromisoformat(matched("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)),
        str,
        lambda text: int(number(text, "1", -(2**63), 2**63 - 1)),
        lambda text: number(
            text, "0.01", Decimal("-99999999.99"), Decimal("99999999.99")
        ),
    )
    fields = [field.strip(" ") for field in line.split(",")]
    try:
        return True, *(
            parse(text) if text else None
            for parse, text in zip(parsers, fields, strict=True)
        )
    except ValueError:
        return False, None, None, None, None, None


def make_corrupted_line(rng):
    line = rng.choice(VALID_LINES)
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", ".5", *"0123459", *" ,.-+e\t\r\n٣"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def test_parsing_corrupted_lines_matches_reference_parser(spark):
    rng = random.Random(11)
    lines = list(enumerate(make_corrupted_line(rng) for _ in range(20_000)))
    parsed_df = parse_till_lines(
        create_literal_df(spark, lines, "id int, raw_line string").repartition(4)
    )
    assert to_sorted_tuples(
        parsed_df.selectExpr("id", "reason is null", *SALE_FIELDS)
    ) == [(line_id, *parse_line_in_python(line)) for line_id, line in lines]


def test_rejected_lines_are_quarantined_with_file_name_and_reason(
    spark, awkward_dir, tmp_path
):
    ticket_sales_load(spark, awkward_dir, str(tmp_path))
    quarantine_df = (
        Workspace(spark, awkward_dir, str(tmp_path)).table("till_quarantine").read()
    )
    assert quarantine_df.columns == ["line_id", "file_name", "raw_line", "reason"]
    reasons = {row.raw_line: row.reason for row in quarantine_df.collect()}
    assert [reasons[line] for line in (None, ",,,,,", "7,2021-02-29,Adult,1,1")] == [
        "no line",
        "wrong field count",
        "bad ticket_date",
    ]
