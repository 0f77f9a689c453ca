import re
from collections import defaultdict

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import make_cdc_event, create_df, read_rows, table
from tillhouse.plans.wallets.transfers import hex_amount_totals, with_event_time


@pytest.mark.parametrize("data", ["shop", "awkward_shop"])
def test_totals_match_python_integer_arithmetic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    events = sorted(
        read_rows(data_dir, "db_changes"),
        key=lambda event: (event["ts_ms"], event["seq"]),
    )
    latest_transfers = {
        row["after"]["id"]: row["after"]
        for row in events
        if row["source"]["table"] == "wallet_transfer" and row["after"]
    }
    amounts_by_address = defaultdict(list)
    for transfer in latest_transfers.values():
        address = transfer.get("address")
        value = transfer.get("value")
        amounts_by_address[address and address.lower()].append(
            "0" if value is None else value
        )

    expected = {}
    for address, raw_amounts in amounts_by_address.items():
        valid_amounts = [
            amount
            for amount in raw_amounts
            if re.fullmatch("0x[0-9a-fA-F]+|[0-9]+", amount)
        ]
        total = sum(
            int(amount, 16 if amount.startswith("0x") else 10)
            for amount in valid_amounts
        )
        expected[address] = (
            len(raw_amounts),
            len(raw_amounts) - len(valid_amounts),
            str(total),
            f"{total // 10**18}.{total % 10**18:018}",
        )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(hex_amount_totals(spark, data_dir))
    } == expected


def test_extracts_event_time_from_custom_fields_in_milliseconds(spark):
    after_images = [
        {"opened": "1740787200123"},
        {"opened": None, "closed": "7"},
        {"opened": "x", "closed": "7"},
        None,
    ]
    changes_df = table(
        spark,
        "db_changes",
        [
            make_cdc_event(seq, "t", "c", image)
            for seq, image in enumerate(after_images)
        ],
    )
    result_df = with_event_time(
        changes_df, ["opened", "closed"], "milliseconds"
    ).select("seq", "time_field", "event_ms")
    assert collect_sorted_rows(result_df) == [
        (0, "opened", 1740787200123),
        (1, "closed", 7),
        (2, "opened", 0),
        (3, "none", 0),
    ]


def test_extracts_event_time_from_first_record_of_array(spark):
    record_arrays = [
        [{"window_start_time": "7"}, {"window_start_time": "3"}],
        [{}, {"window_start_time": "3"}],
        [],
        None,
    ]
    input_df = create_df(
        spark,
        "id int, records array<map<string, string>>",
        list(enumerate(record_arrays)),
    )
    result_df = with_event_time(
        input_df, ["window_start_time"], "milliseconds", image="records"
    )
    assert collect_sorted_rows(result_df.select("id", "event_ms")) == [
        (0, 7),
        (1, 0),
        (2, 0),
        (3, 0),
    ]
