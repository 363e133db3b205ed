"""Test that dump lines are parsed into records without extra shuffles.

All dumps, including the corrupt ones, are synthetic.
"""

import random

from cachetally.jobs.dump_import import import_dump
from cachetally.schema import FILE_LINES_SCHEMA, LOG_SCHEMA
from cachetally.sources.dumps import parse_dump, write_dump
from cachetally.sources.text_files import read_text_lines
from tests.building import frame, create_log_df, request
from tests.comparing import assert_same_rows
from tests.costs import count_shuffled_records


def test_import_shuffles_records_only_by_id_and_day(spark, log, tmp_path, event_log):
    log_df = create_log_df(spark, *map(request, range(5000)))
    dump_path = str(tmp_path / "dump")
    write_dump(log_df, dump_path)
    import_dump(read_text_lines(spark, dump_path), log)
    assert count_shuffled_records(event_log()) < 2.2 * 5000
    assert_same_rows(log.read().select(LOG_SCHEMA.names), log_df)


def test_parses_records_across_line_gaps_and_pages_and_deduplicates_lines(spark):
    rng = random.Random(0)
    sparse_line_numbers = sorted(rng.sample(range(-20_000, 20_000), 400))
    files = {
        "edges": (range(1, 900), {63, 128, 190, 191, *range(300, 520), 899}),
        "dense": (range(1, 400), set(rng.sample(range(1, 400), 150))),
        "sparse": (sparse_line_numbers, set(rng.sample(sparse_line_numbers, 80))),
        None: (range(1, 200), {63, 100}),
    }
    lines, expected = [], []
    for file_name, (line_numbers, continuations) in files.items():
        buffer = []
        for line_no in line_numbers:
            buffer.append(
                (
                    file_name,
                    line_no,
                    f"text {line_no}" + "\\" * (line_no in continuations),
                )
            )
            if line_no not in continuations or line_no == line_numbers[-1]:
                expected.append(
                    (file_name, buffer[0][1], "\n".join(text for *_, text in buffer))
                )
                lines, buffer = lines + buffer, []
    lines_df = frame(spark, lines + lines[::350], FILE_LINES_SCHEMA).repartition(3)
    assert_same_rows(parse_dump(lines_df).select(FILE_LINES_SCHEMA.names), expected)
