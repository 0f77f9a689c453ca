"""Generate a small shop dataset with frequent edge cases. All data, including the corrupt lines, is synthetic.

Ids have low cardinality and one hot key each. Timestamps tie and fall on window and day boundaries, foreign keys
change, most fields are nullable, and arrival order is independent of event time.
"""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.rows import DAY, MINUTE, T0, append_input_file, ms_to_datetime, rule

_OFFSETS = [
    0,
    1,
    2999,
    3000,
    4999,
    5000,
    5001,
    9999,
    10_000,
    5 * MINUTE,
    5 * MINUTE + 1,
]
_OFFSETS += [
    30 * MINUTE,
    30 * MINUTE + 1,
    30 * MINUTE + 5000,
    30 * MINUTE + 5001,
    DAY - 1,
]
_AMOUNTS = ["10.00", "0.125", "-3.505", " 7 ", "+2.5", "99999.99", "0", "", "N/A", None]
_TERMS = [
    "手机",
    "手机壳 RED red",
    "苹果手机壳",
    "tea",
    "Tea",
    " tea,café ",
    "茶　X12",
    "",
    ",",
    None,
]
_TEXTS = [
    "好手机",
    "Bad TEA, really",
    'a\nb\t"c"\\',
    "   ",
    "",
    "【好】(ok)!",
    "teapot 👍",
    "坏坏蛋",
    None,
]
_PAGES = [
    "home",
    "search",
    "good_detail",
    "good_detail",
    "cart",
    "order",
    "payment",
    "login",
    None,
]


class _RandomDataGenerator(Random):
    def key(self, cardinality: int) -> str:
        return "1" if self.random() < 0.3 else str(self.randint(1, cardinality))

    def link(self, cardinality: int) -> str | None:
        return self.choice([None, ""]) if self.random() < 0.1 else self.key(cardinality)

    def time(self) -> int:
        return T0 + self.choice([0, 0, 0, 0, 1, 8, 9, 17]) * DAY + self.choice(_OFFSETS)

    def time_text(self) -> str | None:
        return self.choice([str(self.time())] * 5 + ["", "N/A", None])

    def topic(self, count: int, make_message) -> list[dict]:
        """Generate messages with sequence numbers and arrival times, including some duplicate deliveries."""
        messages = []
        rows = []
        seq = 0
        arrival_ms = T0 + 10 * DAY - count * 4000
        for _ in range(count):
            messages.append(
                self.choice(messages)
                if messages and self.random() < 0.08
                else make_message(self)
            )
            seq += self.randint(1, 9)
            arrival_ms += self.choice([0, 0, 0.001, 1000, 2500, 5000, 10_000, 30_000])
            rows.append(
                {"seq": seq, "arrived_at": ms_to_datetime(arrival_ms), **messages[-1]}
            )
        return rows


def _random_common_fields(dice: _RandomDataGenerator) -> dict:
    return {
        "ar": dice.link(2),
        "uid": dice.choice([None, dice.link(25), dice.link(25)]),
        "os": dice.choice(
            ["iOS 17", "Android 14.0", "Android", "android 9", " x", "", None]
        ),
        "ch": dice.choice(["web", "Web", "", None]),
        "is_new": dice.choice(["1", "1", "0", "yes", None]),
        "md": dice.choice(["A 1", "é", None]),
        "vc": dice.choice(["v1", None]),
        "ba": dice.choice(["A", "B", None]),
        "sid": dice.link(40),
    }


def _random_page(dice: _RandomDataGenerator) -> dict:
    item_type = dice.choice(
        ["sku_id", "sku_id", "keyword", "keyword", "order_id", None]
    )
    return {
        "page_id": dice.choice(_PAGES),
        "item": dice.choice(_TERMS) if item_type == "keyword" else dice.link(8),
        "item_type": item_type,
        "during_time": dice.choice([0, -1, 15, 4000, 7_200_000, None]),
        "last_page_id": dice.choice(["search", "search", "login", "home", "", None]),
        "from_pos_id": dice.choice([1, 1, None]),
        "from_pos_seq": dice.choice([0, 0, 1, None]),
    }


def _random_page_view(dice: _RandomDataGenerator) -> dict:
    common, page = (
        factory(dice) if dice.random() < 0.95 else None
        for factory in (_random_common_fields, _random_page)
    )
    return {
        "mid": dice.choice(["mid_0", "MID_0", ""] + [f"mid_{dice.key(90)}"] * 6),
        "common": common,
        "page": page,
        "ts": dice.time(),
    }


def _random_log_line(dice: _RandomDataGenerator) -> dict:
    displays = [
        {
            "item": dice.link(2),
            "pos_id": dice.choice([1, 1, None]),
            "pos_seq": dice.choice([0, 1]),
        }
        for _ in "abc"
    ]
    optional_fields = {
        "page": (0.9, _random_page(dice)),
        "start": (0.2, dice.choice([{"entry": "icon", "loading_time": 12}, {}, None])),
        "err": (
            0.2,
            dice.choice([{"error_code": 7, "msg": dice.choice(_TEXTS)}, {}, None]),
        ),
        "displays": (0.5, dice.choice([displays, displays[:1] * 2, [], None])),
        "actions": (
            0.3,
            dice.choice(
                [
                    [{"action_id": "cart_add", "item": "1", "ts": dice.time()}, {}],
                    [],
                    None,
                ]
            ),
        ),
        "trial": (0.1, {"ts": 5, "start": {}}),
    }
    fields = [
        (name, value)
        for name, (probability, value) in optional_fields.items()
        if dice.random() < probability
    ]
    fields.append(
        (
            "common",
            _random_common_fields(dice)
            | {"mid": dice.choice([f"mid_{dice.key(30)}"] * 30 + ["", None, 7])},
        )
    )
    fields.append(
        (
            "ts",
            dice.choice(
                [dice.time()] * 40 + [T0 // 1000, str(T0), "soon", T0 + 0.5, None]
            ),
        )
    )
    dice.shuffle(fields)
    line = json.dumps(dict(fields), ensure_ascii=dice.random() < 0.5)
    malformed = [
        None,
        "",
        " ",
        "null",
        "upload failed",
        f"[{line}]",
        line[:-1],
        line[:40],
        line + line,
        line + " x",
        "{}",
    ]
    escaped = line.replace('"err"', '"\\u0065rr"')
    return {
        "line": (
            dice.choice(malformed)
            if dice.random() < 0.1
            else dice.choice([line, line, f" {line} ", escaped])
        )
    }


def _random_row_images(dice: _RandomDataGenerator) -> dict[str, dict]:
    amount = lambda: dice.choice(_AMOUNTS)
    code = lambda *codes: dice.choice([*codes, *codes, "9999", None])
    user_id = dice.link(25)
    order_id = dice.link(20)
    sku_id = dice.link(4)
    order_detail_id = dice.link(60)
    payment = {
        "order_id": order_id,
        "sku_id": sku_id,
        "payment_type": code("1101", "1102"),
        "total_amount": amount(),
        "user_id": user_id,
        "callback_time": dice.time_text(),
    }
    return {
        "order_info": {
            "user_id": user_id,
            "province_id": dice.link(3),
            "total_amount": amount(),
            "order_status": code("1001", "1002", "1003", "1006"),
            "create_time": dice.time_text(),
            "operate_time": dice.time_text(),
        },
        "order_detail": {
            "id": dice.key(60),
            "order_id": order_id,
            "sku_id": sku_id,
            "sku_name": dice.choice(_TEXTS),
            "order_price": amount(),
            "sku_num": dice.choice(["1", " 3", "", None]),
            "create_time": dice.time_text(),
            "split_total_amount": amount(),
            "split_activity_amount": amount(),
            "split_coupon_amount": amount(),
        },
        "order_detail_activity": {
            "order_detail_id": order_detail_id,
            "activity_id": dice.link(5),
            "activity_rule_id": dice.link(5),
        },
        "order_detail_coupon": {
            "order_detail_id": order_detail_id,
            "coupon_id": dice.link(5),
        },
        "payment_info": {**payment, "payment_status": code("1601", "1602", "1602")},
        "refund_payment": {**payment, "refund_status": code("1602", "1602", "1602")},
        "order_refund_info": {
            "user_id": user_id,
            "order_id": order_id,
            "sku_id": sku_id,
            "refund_type": code("1501"),
            "refund_reason_type": code("1301", "1306"),
            "refund_num": dice.key(3),
            "refund_amount": amount(),
            "refund_status": code("705", "0705", "0705"),
            "create_time": dice.time_text(),
        },
        "cart_info": {
            "user_id": user_id,
            "sku_id": sku_id,
            "sku_num": dice.choice(["1", "5", " -2 ", "N/A", "", None]),
            "is_ordered": code("0", "1"),
        },
        "coupon_use": {
            "coupon_id": dice.link(5),
            "user_id": user_id,
            "get_time": dice.time_text(),
            "used_time": dice.time_text(),
        },
        "coupon_info": {"id": dice.key(4), "coupon_name": dice.choice(_TEXTS)},
        "activity_info": {"id": dice.key(4), "activity_name": dice.choice(_TEXTS)},
        "comment_info": {
            "user_id": user_id,
            "sku_id": sku_id,
            "appraise": code("1201", "1203", "1306"),
            "comment_txt": dice.choice(_TEXTS),
        },
        "favor_info": {"user_id": user_id, "ts_ms": "7", "seq": None},
        "user_info": {
            "name": dice.choice(_TEXTS),
            "user_level": dice.link(2),
            "gender": dice.choice(["F", "", None]),
            "birthday": dice.choice(
                [str(dice.randint(-9000, 15000))] * 4 + ["N/A", None]
            ),
        },
        "user_info_sup_msg": {
            "uid": user_id,
            "height": dice.link(9),
            "weight": dice.link(9),
            "unit_height": "cm",
        },
        "sku_info": {
            "id": dice.key(9),
            "sku_name": dice.choice(_TEXTS),
            "spu_id": dice.link(3),
            "price": amount(),
        },
        "wallet_transfer": {
            "address": dice.choice(["0xAB", "0xab", "0xcd", "", None]),
            "value": dice.choice(
                [
                    hex(2**256 - 1),
                    str(10**40),
                    "0x0F",
                    "007",
                    "0x",
                    "0X1",
                    "-1",
                    " 1",
                    None,
                ]
            ),
            "data": dice.choice(["0x", "0x" + "é" * 63, "zz" + "a\n" * 70, None]),
            "block_timestamp": dice.choice(
                ["1740787200", "0", "1" * 13, "5\n", "", None, None]
            ),
            "timestamp": dice.choice(["1740787201", "-5", None]),
        },
    }


def _random_cdc_event(dice: _RandomDataGenerator) -> dict:
    table = dice.choice(
        [
            *_random_row_images(dice),
            "order_info",
            "order_info",
            "order_detail",
            "order_detail",
            None,
        ]
    )
    op = (
        dice.choice("rccccuuuuuudd")
        if dice.random() < 0.97 or table != "favor_info"
        else "bootstrap-insert"
    )

    def make_row_image() -> dict | None:
        entries = list(
            {"id": dice.key(20), **_random_row_images(dice).get(table, {})}.items()
        )
        return (
            dice.choice([{}, None])
            if dice.random() < 0.04
            else dict(dice.sample(entries, len(entries)))
        )

    source = {"db": dice.choice(["shop"] * 15 + ["shop_test", None]), "table": table}
    return {
        "source": source,
        "op": op,
        "ts_ms": dice.time(),
        "before": make_row_image() if op in "ud" else None,
        "after": None if op == "d" else make_row_image(),
    }


def _random_feed_message(dice: _RandomDataGenerator) -> dict:
    if dice.random() < 0.15:
        return {"id": dice.key(90)}
    amounts = {
        f"split_{name}_amount": dice.choice(_AMOUNTS)
        for name in ("original", "activity", "coupon", "total")
    }
    foreign_keys = {
        name: dice.link(3)
        for name in ("order_id", "user_id", "province_id", "activity_id", "coupon_id")
    }
    return {
        "id": dice.key(90),
        "sku_id": dice.link(30),
        "ts_ms": dice.time(),
        **amounts,
        **foreign_keys,
    }


def _random_cart_snapshots(dice: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            "id": cart_id,
            "snap_date": date(2025, 3, day),
            "user_id": dice.choice(["1", "1", "1", "", None]),
            "cart_price": dice.choice([Decimal("-0.50")] * 4 + [None]),
            "is_ordered": cart_id % 2 == 0 or None,
            "create_time": dice.choice(
                [ms_to_datetime(T0)] * 5
                + [ms_to_datetime(T0 + 0.001), ms_to_datetime(-1.5), None]
            ),
        }
        for day in (1, 2, 5, 9)
        for cart_id in range(25)
        if dice.random() < 0.7
    ]
    return [*rows, *rows[::7], {"id": 99, "snap_date": date(2025, 3, 2)}]


def _make_routing_rules() -> list[dict]:
    def dim_rule(seq, op, offset_ms, source, sink, columns, key="id"):
        return rule(
            seq,
            "dim",
            op,
            offset_ms,
            source_table=source,
            sink_table=sink,
            sink_columns=columns,
            sink_row_key=key,
        )

    def fact_rule(seq, op, offset_ms, source, source_type, sink, columns):
        return rule(
            seq,
            "fact",
            op,
            offset_ms,
            source_table=source,
            source_type=source_type,
            sink_table=sink,
            sink_columns=columns,
        )

    return [
        dim_rule(1, "r", 0, "user_info", "people", "id,name, gender,user_level,name"),
        dim_rule(
            2, "r", 5000, "user_info", "people", "id,name, gender,user_level,name"
        ),
        dim_rule(3, "c", 0, "user_info_sup_msg", "people", "height,id", key="uid"),
        dim_rule(4, "u", 3000, "sku_info", "../odd name=%41/商品", "sku_name,price"),
        dim_rule(5, "c", 1, "sku_info", "skus", "price"),
        dim_rule(6, "c", 0, "cart_info", "carts", "id"),
        dim_rule(7, "d", 0, "cart_info", "carts", "id"),
        dim_rule(8, "d", 0, "favor_info", "007", None),
        dim_rule(9, "c", DAY, "favor_info", "007", None),
        dim_rule(10, "c", 0, "comment_info", None, "id"),
        dim_rule(11, "c", 0, "depot_info", "depots", "id"),
        dim_rule(12, "c", 0, "payment_info", "payments", "id", key=None),
        dim_rule(13, "c", 0, None, "nothing", "id"),
        dim_rule(14, "c", 0, "order_detail_coupon", "", "coupon_id"),
        fact_rule(15, "r", 0, "favor_info", "c", "favourites", "id,user_id,ts_ms,seq"),
        fact_rule(16, "u", 5000, "favor_info", "c", "007", "seq, id,ts_ms"),
        fact_rule(17, "c", 3000, "favor_info", "u", "favourites", None),
        fact_rule(18, "c", 0, "favor_info", "bootstrap-insert", "favourites", "id"),
        fact_rule(19, "c", 0, "cart_info", "u", "carts", "id"),
        fact_rule(20, "d", DAY, "cart_info", "u", "carts", "id"),
        fact_rule(21, "c", 1, "user_info", "c", "users", "id"),
        fact_rule(22, "u", 1, "user_info", "c", None, "id"),
        fact_rule(23, "c", 0, "comment_info", "c", "", "comment_txt"),
        {"seq": 24, "kind": "fact", "op": "d", "ts_ms": T0},
    ]


def _to_records(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    dice = _RandomDataGenerator(seed)
    codes = [
        "0705",
        "1001",
        "1002",
        "1003",
        "1101",
        "1102",
        "1201",
        "1203",
        "1301",
        "1501",
        "1602",
    ]
    tables = {
        "page_log": dice.topic(700, _random_page_view),
        "app_log": dice.topic(600, _random_log_line),
        "db_changes": dice.topic(1800, _random_cdc_event),
        "order_feed": dice.topic(400, _random_feed_message),
        "cart_snapshots": _random_cart_snapshots(dice),
        "route_config": _make_routing_rules(),
        "dim_sku_info": [
            {
                "id": str(sku_id),
                "sku_name": dice.choice(_TEXTS),
                "spu_id": dice.link(3),
                "tm_id": dice.link(2),
                "category3_id": dice.link(5),
                "price": dice.choice(_AMOUNTS),
            }
            for sku_id in (1, 2, 3, 5, 7, 10, 11, 12, 20)
        ],
        "dim_spu_info": _to_records("id spu_name", ("1", "model"), ("2", None)),
        "dim_base": _to_records(
            "kind id name parent_id",
            *[
                ("province", "1", "North"),
                ("province", "2", None),
                ("trademark", "1", "Mark"),
            ],
            *[
                ("category1", "1", "phones"),
                ("category1", "2", "drinks"),
                ("category1", "3", None),
            ],
            *[
                ("category2", "1", "a", "1"),
                ("category2", "2", "b", "2"),
                ("category2", "3", "c", "9"),
            ],
            *[
                ("category3", "1", "手机", "1"),
                ("category3", "2", "tea", "2"),
                ("category3", "10", "tea", "1"),
            ],
            *[("category3", "3", "tea", "3"), ("category3", "4", "Tea", None)],
        ),
        "base_dic": _to_records(
            "dic_code info",
            *[(code, {"dic_name": f"name {code}"}) for code in codes],
            ("1306", None),
        ),
        "category_compare_dic": _to_records(
            "id category_name search_category",
            *[
                (5, "phones", "性价比"),
                (2, "phones", "科技与数码"),
                (3, "drinks", None),
                (4, "drinks", "性价比"),
                (1, None, "x"),
            ],
        ),
        "word_lists": [
            *[
                {"word": word, "list_name": "sensitive"}
                for word in (
                    "tea",
                    " TEA ",
                    "teapot",
                    "坏",
                    "坏蛋",
                    "d t",
                    "(",
                    "",
                    None,
                )
            ],
            *[
                {"word": word, "list_name": "lexicon"}
                for word in (
                    "手机",
                    "手机",
                    "手机壳",
                    "苹果",
                    "果手",
                    "茶 ",
                    "red",
                    "",
                    None,
                )
            ],
        ],
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(_TEXTS * 2 + _TERMS)
        ],
    }
    for name, rows in tables.items():
        append_input_file(output_dir, name, dice.sample(rows, len(rows)))
    return str(output_dir)
