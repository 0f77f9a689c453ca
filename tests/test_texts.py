import math
import re
from itertools import groupby

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import append_input_file, create_df, read_json_lines, read_rows, view
from tillhouse.cli import main
from tillhouse.operators.segments import (
    make_best_path_segmenter,
    make_longest_match_segmenter,
)
from tillhouse.operators.words import MAX_BROADCAST_CHARACTERS, with_matched_words
from tillhouse.plans.texts.searches import search_smart_segments


def _create_words_df(spark, *words):
    return create_df(spark, "word string", [(word,) for word in words])


@pytest.fixture(params=["broadcast", "joined"])
def any_dictionary_size(request, configure):
    configure({MAX_BROADCAST_CHARACTERS: "-1"} if request.param == "joined" else {})


def test_matches_all_overlapping_words(spark, any_dictionary_size):
    texts_df = create_df(
        spark,
        "id int, text string",
        list(enumerate(["ushers 👍坏蛋", "x" * 30_000 + "he", "a+b", "", None])),
    )
    matched_df = with_matched_words(
        texts_df,
        "id",
        "text",
        _create_words_df(spark, "he", "he", "she", "hers", "👍坏", "a.b", "", None),
        "hits",
    )
    assert [row[-1] for row in collect_sorted_rows(matched_df)] == [
        ("he", "hers", "she", "👍坏"),
        ("he",),
        (),
        (),
        (),
    ]
    assert {
        row[-1]
        for row in collect_sorted_rows(
            with_matched_words(texts_df, "id", "text", _create_words_df(spark), "hits")
        )
    } == {()}


def test_longest_match_segments(spark, any_dictionary_size):
    expected = {
        "研究生命起源": ("研究生", "命", "起源"),
        "X12手机壳,Café": ("x12", "手机", "壳", "café"),
        "--": (),
        None: (),
    }
    texts_df = create_df(spark, "text string", [(text,) for text in expected])
    lexicon_df = _create_words_df(
        spark, "研究", "研究生", "生命", "起源", "手机", "手机壳,", None
    )
    assert (
        dict(
            collect_sorted_rows(
                make_longest_match_segmenter(lexicon_df).split(texts_df, "text")
            )
        )
        == expected
    )


def test_segmenters_work_from_sql(spark, any_dictionary_size):
    def segment_with_sql(segmenter):
        segmenter.register("split_words")
        searches_sql = "VALUES ('苹果手机 Pro 2台'), ('手机'), ('手机'), (''), (NULL) AS searches(term)"
        return collect_sorted_rows(
            spark.sql(
                f"SELECT pos, keyword FROM {searches_sql}, LATERAL split_words(term)"
            )
        )

    lexicon_df = _create_words_df(spark, "手机", "苹果")
    common_segments = [(0, "手机"), (0, "手机"), (0, "苹果"), (1, "手机"), (2, "pro")]
    assert segment_with_sql(make_longest_match_segmenter(lexicon_df)) == [
        *common_segments,
        (3, "2"),
        (4, "台"),
    ]
    assert segment_with_sql(
        make_best_path_segmenter(lexicon_df, _create_words_df(spark, "台"))
    ) == [*common_segments, (3, "2台")]


def test_keyword_job_segments_chinese_text_from_cli(
    spark, any_dictionary_size, tmp_path
):
    append_input_file(
        tmp_path,
        "word_lists",
        [{"word": word, "list_name": "mine"} for word in ("手机", "苹果")],
    )
    append_input_file(
        tmp_path,
        "page_log",
        [
            view(
                1,
                page={
                    "last_page_id": "search",
                    "item_type": "keyword",
                    "item": "手机苹果手机",
                },
            )
        ],
    )
    path_args = f"--input {tmp_path}/page_log.parquet --output {tmp_path}/output --checkpoint {tmp_path}/checkpoint"
    main(
        f"stream_keywords {path_args} --lexicon mine --data-dir {tmp_path}".split(),
        spark,
    )
    assert {
        record["keyword"]: record["keyword_count"]
        for record in read_json_lines(tmp_path / "output")
    } == {"手机": 2, "苹果": 1}


def test_best_path_segmenter_resolves_overlaps_and_merges_quantities(
    spark, any_dictionary_size
):
    expected = {
        "研究生命起源": ("研究", "生命", "起源"),
        "化妆和服装": ("化妆", "和", "服装"),
        "三十五公斤大米": ("三十五公斤", "大米"),
        "1.5升可乐两瓶": ("1.5升", "可乐", "两瓶"),
        "１．５升 2 瓶": ("１", "５", "升", "2", "瓶"),
        "三星S24 128GB，2万元": ("三星", "s24", "128gb", "2万元"),
        "统一两箱": ("统", "一两箱"),
        "": (),
        None: (),
    }
    texts_df = create_df(spark, "text string", [(text,) for text in expected])
    lexicon_df = _create_words_df(
        spark, *"研究 研究生 生命 起源 化妆 和服 服装 大米 可乐 三星 统一".split()
    )
    segmenter = make_best_path_segmenter(
        lexicon_df, _create_words_df(spark, *"公斤 升 瓶 元 箱".split())
    )
    assert dict(collect_sorted_rows(segmenter.split(texts_df, "text"))) == expected


def _brute_force_segments(term, words, measure_words):
    numeral_pattern = "[零一二两三四五六七八九十百千万亿壹贰叁肆伍陆柒捌玖拾佰仟]+"
    non_han_pattern = r"(?:[^\W_一-龥]|(?<=[0-9])\.(?=[0-9]))+"
    spans = {
        (start, end)
        for end in range(len(term) + 1)
        for start in range(end)
        if term[start:end] in words
    }
    spans |= {
        match.span()
        for pattern in (numeral_pattern, non_han_pattern)
        for match in re.finditer(pattern, term)
    }
    split_points = [
        pos
        for pos in range(len(term) + 1)
        if not any(start < pos < end for start, end in spans)
    ]

    def enumerate_paths(low, high):
        for start, end in spans:
            if low <= start and end <= high:
                yield from (
                    [(start, end), *rest] for rest in [[], *enumerate_paths(end, high)]
                )

    def score_path(path):
        lengths = [end - start for start, end in path]
        path_start = path[0][0]
        path_end = path[-1][1]
        weighted_length = sum(rank * length for rank, length in enumerate(lengths, 1))
        boundary_tiebreaker = [-boundary for span in path for boundary in span]
        return (
            sum(lengths),
            -len(path),
            path_end - path_start,
            path_end,
            math.prod(lengths),
            weighted_length,
            boundary_tiebreaker,
        )

    best_spans = [
        span
        for bounds in zip(split_points, split_points[1:])
        for span in max(enumerate_paths(*bounds), key=score_path, default=[])
    ]
    unmatched_spans = [
        match.span()
        for match in re.finditer("[一-龥]", term)
        if all(not start <= match.start() < end for start, end in best_spans)
    ]
    segments = []
    merge_state = "nothing"
    prev_end = None
    for start, end in sorted(best_spans + unmatched_spans):
        token, is_adjacent, prev_end = term[start:end], start == prev_end, end
        if (
            is_adjacent
            and merge_state == "numerals"
            and re.fullmatch(numeral_pattern, token)
        ):
            segments[-1], merge_state = segments[-1] + token, "measure"
        elif is_adjacent and merge_state != "nothing" and token in measure_words:
            segments[-1], merge_state = segments[-1] + token, "nothing"
        else:
            segments.append(token.lower())
            state_by_pattern = {
                "[0-9.]+": "numerals",
                numeral_pattern: "measure",
                ".+": "nothing",
            }
            merge_state = next(
                state
                for pattern, state in state_by_pattern.items()
                if re.fullmatch(pattern, token)
            )
    return segments


def test_search_term_segmentation_matches_brute_force(spark, shop):
    entries = read_rows(shop, "word_lists") + read_rows(shop, "segment_words")
    lexicon, measure_words = (
        {
            row["word"]
            for row in entries
            if row["list_name"] == list_name
            and re.fullmatch("[一-龥]+", row["word"] or "")
        }
        for list_name in ("lexicon", "measure")
    )
    compared_count = 0
    for term, rows in groupby(
        collect_sorted_rows(search_smart_segments(spark, shop)), key=lambda row: row[0]
    ):
        segments = [row[2] for row in rows]
        assert "".join(segments).replace(".", "") == "".join(
            filter(str.isalnum, term.lower())
        )
        if len(term) < 14:
            assert segments == _brute_force_segments(
                term, lexicon | measure_words, measure_words
            )
            compared_count += 1
    assert compared_count > 500
