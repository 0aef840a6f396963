"""Tests for roster validation and employee table loads. All employee data is synthetic."""

import csv
import io
import random

import pytest

from tallyard import Warehouse
from tallyard.feed.roster import (
    get_accepted_employees,
    get_rejected_records,
    validate_roster,
)
from tallyard.jobs.directory import replace_employees, upsert_employees
from tallyard.sources.roster_files import RosterHeaderError
from tests.builders import ROSTER_HEADER, make_lines_df, write_lines
from tests.support import assert_rows, rows_of


def test_standard_csv_writer_output_round_trips(spark):
    rng = random.Random(5)

    def make_field() -> str:
        return "".join(rng.choices("a ,\"\\#'é\t", k=rng.randint(1, 4)))

    employees = [
        (f"{make_field()}{i}", make_field(), make_field(), make_field(), make_field())
        for i in range(1000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(employees)
    lines_df = make_lines_df(spark, [ROSTER_HEADER, *buffer.getvalue().splitlines()])
    assert_rows(get_accepted_employees(validate_roster(lines_df)), employees)


def test_rejected_records_have_reasons(spark):
    lines = [
        "a,A,P,L1,X",
        "a,A,P,L1,X",
        "a,,P,L2,X",
        "b,B,P,L1,X",
        "b,B,P,L2,X",
        "c,C,P",
        " ",
    ]
    validated_df = validate_roster(
        make_lines_df(spark, [*lines, "," * 30_000, 'd,D,P,L1,"X'])
    )
    assert rows_of(get_accepted_employees(validated_df)) == [("a", "A", "P", "L1", "X")]
    assert dict(
        get_rejected_records(validated_df).select("line_id", "reason").collect()
    ) == {
        2: "empty_field",
        3: "conflicting_records",
        4: "conflicting_records",
        **dict.fromkeys([5, 7, 8], "wrong_field_count"),
    }


def test_loads_files_with_bom_and_crlf_line_endings(spark, tmp_path):
    roster_path = tmp_path / "roster.csv"
    roster_path.write_bytes(f"{ROSTER_HEADER}\r\na,Å,P,L1,X\r\n".encode("utf-8-sig"))
    assert replace_employees(spark, str(roster_path), str(tmp_path / "warehouse")) == 1
    employee = Warehouse(spark, tmp_path / "warehouse").read("employees").first()
    assert (
        employee[:5] == ("a", "Å", "P", "L1", "X") and employee.created_at is not None
    )


def test_upsert_is_idempotent_and_preserves_absent_employees_and_created_at(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    unchanged_lines = [ROSTER_HEADER, "a,A,P,L1,X"]
    old_path = write_lines(
        tmp_path / "old.csv", [*unchanged_lines, "b,B,P,L1,X", "c,C,P,L1,X"]
    )
    new_path = write_lines(
        tmp_path / "new.csv", [*unchanged_lines, "b,B,P,L2,X", "d,D,P,L1,X"]
    )
    replace_employees(spark, old_path, warehouse.root)
    loaded_at = warehouse.read("employees").first().created_at

    merged_rows = upsert_employees(spark, new_path, warehouse.root).collect()
    assert {
        row.email: (row.level, row.merge_action, row.created_at > loaded_at)
        for row in merged_rows
    } == {
        "a": ("L1", "unchanged", False),
        "b": ("L2", "updated", False),
        "c": ("L1", "absent", False),
        "d": ("L1", "inserted", True),
    }

    stored_rows = rows_of(warehouse.read("employees"))
    upsert_employees(spark, new_path, warehouse.root)
    assert len(stored_rows) == 4
    assert_rows(warehouse.read("employees"), stored_rows)


def test_columns_are_mapped_per_file_header_and_invalid_header_aborts_load(
    spark, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    roster_dir = tmp_path / "roster"
    write_lines(roster_dir / "one.csv", [ROSTER_HEADER, "a,A,P,L1,X"])
    write_lines(
        roster_dir / "two.csv",
        ["", '"level",full_name,email,location,practice', "L2,B,b,Y,Q"],
    )
    replace_employees(spark, str(roster_dir), str(warehouse_dir))
    employees_df = Warehouse(spark, warehouse_dir).read("employees").drop("created_at")
    assert_rows(employees_df, [("a", "A", "P", "L1", "X"), ("b", "B", "Q", "L2", "Y")])

    paths_before = set(warehouse_dir.rglob("*"))
    invalid_headers = {
        "lacks .'level'": "email,full_name,practice,location",
        "has the unknown .'desk'": f"{ROSTER_HEADER},desk",
        "repeats .'email'": f"{ROSTER_HEADER},email",
    }
    for error_pattern, header in invalid_headers.items():
        write_lines(roster_dir / "two.csv", [header])
        with pytest.raises(RosterHeaderError, match=f"two.csv {error_pattern}"):
            replace_employees(spark, str(roster_dir), str(warehouse_dir))
    with pytest.raises(RosterHeaderError, match="no file"):
        replace_employees(
            spark, write_lines(tmp_path / "blank.csv", [""]), str(warehouse_dir)
        )
    assert set(warehouse_dir.rglob("*")) == paths_before
