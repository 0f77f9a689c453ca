"""Explicit schemas for the warehouse inputs. No job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()
STRING_MAP = MapType(TEXT, TEXT)


def build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_fields(names: str) -> dict[str, DataType]:
    """Map each space-separated field name to the string type."""
    return dict.fromkeys(names.split(), TEXT)


def get_field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


# Every topic message has a unique sequence number in arrival order and a broker ingestion timestamp.
ARRIVAL_FIELDS = {"seq": LONG, "arrived_at": TIME}

COMMON_SCHEMA = build_struct(**string_fields("ar uid os ch is_new md vc ba sid"))
PAGE_SCHEMA = build_struct(
    **string_fields("page_id item item_type"),
    during_time=LONG,
    last_page_id=TEXT,
    from_pos_id=INT,
    from_pos_seq=INT,
)

# Optional fields of an app log record.
LOG_FIELDS = {
    "page": PAGE_SCHEMA,
    "start": build_struct(
        entry=TEXT, loading_time=LONG, open_ad_id=LONG, open_ad_ms=LONG
    ),
    "err": build_struct(error_code=LONG, msg=TEXT),
    "displays": ArrayType(
        build_struct(**string_fields("item item_type"), pos_id=INT, pos_seq=INT)
    ),
    "actions": ArrayType(
        build_struct(**string_fields("action_id item item_type"), ts=LONG)
    ),
}

ORDER_LINE_FIELDS = string_fields(
    "id order_id user_id sku_id sku_name province_id activity_id activity_rule_id coupon_id date_id create_time"
    " sku_num split_original_amount split_activity_amount split_coupon_amount split_total_amount"
)
RULE_SCHEMA = build_struct(
    **string_fields(
        "source_table source_type sink_table sink_family sink_columns sink_row_key"
    )
)

SCHEMAS = {
    "app_log": build_struct(**ARRIVAL_FIELDS, line=TEXT),
    "page_log": build_struct(
        **ARRIVAL_FIELDS, mid=TEXT, common=COMMON_SCHEMA, page=PAGE_SCHEMA, ts=LONG
    ),
    "db_changes": build_struct(
        **ARRIVAL_FIELDS,
        source=STRING_MAP,
        op=TEXT,
        ts_ms=LONG,
        before=STRING_MAP,
        after=STRING_MAP,
    ),
    "order_feed": build_struct(**ARRIVAL_FIELDS, **ORDER_LINE_FIELDS, ts_ms=LONG),
    "cart_snapshots": build_struct(
        id=LONG,
        snap_date=DateType(),
        **string_fields("user_id sku_id"),
        sku_num=INT,
        cart_price=DecimalType(16, 2),
        is_ordered=BooleanType(),
        create_time=TIME,
    ),
    "dim_sku_info": build_struct(
        **string_fields("id sku_name spu_id tm_id category3_id price")
    ),
    "dim_spu_info": build_struct(**string_fields("id spu_name category3_id tm_id")),
    "dim_base": build_struct(**string_fields("kind id name parent_id")),
    "base_dic": build_struct(dic_code=TEXT, info=build_struct(dic_name=TEXT)),
    "category_compare_dic": build_struct(
        id=LONG, **string_fields("category_name search_category")
    ),
    "route_config": build_struct(
        seq=LONG, kind=TEXT, op=TEXT, ts_ms=LONG, before=RULE_SCHEMA, after=RULE_SCHEMA
    ),
    "word_lists": build_struct(**string_fields("word list_name")),
    "segment_words": build_struct(**string_fields("word list_name")),
    "search_terms": build_struct(search_id=LONG, term=TEXT),
    "documents": build_struct(doc_id=LONG, text=TEXT),
}

# A page log derived from the app log may re-emit a page view with a ``revision`` and its ``is_new`` flag flipped.
REVISION_COLUMN = "revision"
REVISED_PAGE_LOG_SCHEMA = build_struct(
    **get_field_types(SCHEMAS["page_log"]), **{REVISION_COLUMN: LONG}
)
