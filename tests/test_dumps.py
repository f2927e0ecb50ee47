"""Tests for reading and landing JSON dumps. All malformed files here are synthetic."""

import json
from pathlib import Path

import pytest

from cardlake.errors import InputError
from cardlake.plans.load import load_dump
from cardlake.plans.loader import land_snapshot
from cardlake.plans.normalise import deduplicate_documents
from cardlake.sources.dumps import read_dump, refusing_malformed, write_dump
from cardlake.tables import CARD_FEED
from tests.builders import make_card, feed
from tests.compare import rows

MALFORMED_FILE_CONTENTS = [
    *(
        "",
        " \n",
        '[{"id": "a"}, {"id": "b',
        '[{"id": "a"}',
        "<html>",
        '[{"id": "a", "cmc": {}}]',
        "[1]",
        "[null]",
    ),
    *(
        '{"object": "error", "status": 503}',
        '{"data": [{"id": "a"}]}',
        '[{"id": "a"}]\n[{"id": "b"}]',
    ),
    *(
        '[{"id": "a"}] x',
        '[{"id": "a"}]\n[{"id',
        '[{"id": "a"}],0,0,0]',
        '[[{"id": "a"}]]',
        "[{'id': 'a'}]",
    ),
]


def test_write_dump_writes_one_json_array_per_file(tmp_path):
    documents = feed(
        *[make_card(str(i), oracle_text='two\n"lines" é') for i in range(5)]
    )
    write_dump(documents, str(tmp_path / "dump"), documents_per_file=1)
    arrays = [
        json.loads(path.read_text("utf-8"))
        for path in (tmp_path / "dump").glob("part-*")
    ]
    written = [document for array in arrays for document in array]
    assert len(arrays) == len(written) == 5
    assert {(doc["set"], doc["oracle_text"], "artist" in doc) for doc in written} == {
        ("aaa", 'two\n"lines" é', False)
    }


def test_read_dump_assigns_feed_positions_to_upstream_dump(spark, tmp_path):
    path = tmp_path / "cards.json"
    path.write_text(
        json.dumps(
            [{"id": "b", "set": "aaa", "power": 2, "legalities": {}}, {"id": "a"}],
            indent=4,
        )
    )
    documents = read_dump(spark, str(path))
    assert rows(documents, "feed_pos", "id", "set_code", "power") == [
        (0, "b", "aaa", "2"),
        (1, "a", None, None),
    ]


def array_text(layout: str) -> str:
    text = "line\n    {\n{ é ]"
    documents = [
        {"id": str(n), "oracle_text": text, "card_faces": [{"name": "a"}, {}]}
        for n in range(60)
    ] + [{}]
    if layout == "line_per_document":
        return (
            "[\n"
            + ",\n".join(
                json.dumps(document, ensure_ascii=False) for document in documents
            )
            + "\n]\n"
        )
    indent = {"indented": 4, "windows": "\t", "flush_left": 0, "one_line": None}[layout]
    line_break = "\r\n" if layout == "windows" else "\n"
    return json.dumps(documents, indent=indent, ensure_ascii=False).replace(
        "\n", line_break
    )


def test_read_dump_is_independent_of_whitespace_and_split_size(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    texts = list(
        map(
            array_text,
            ("line_per_document", "indented", "windows", "flush_left", "one_line"),
        )
    )
    texts += [
        texts[0].replace("},\n", "}, \n"),
        texts[0].replace(',\n{"id": "9"', ',{"id": "9"'),
        f"\ufeff {texts[1]}",
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.json").write_bytes(text.encode())
    actual = (
        read_dump(spark, str(tmp_path))
        .orderBy("feed_pos")
        .select("id", "oracle_text")
        .collect()
    )
    assert (
        actual
        == [
            (document.get("id"), document.get("oracle_text"))
            for document in json.loads(texts[0])
        ]
        * 8
    )


def test_reads_all_files_and_deduplicates_in_filename_order(spark, tmp_path):
    (tmp_path / "x more").mkdir()
    (tmp_path / "part 1.json").write_text(
        '[{"id": "other"}, {"id": "a", "name": "first"}]'
    )
    (tmp_path / "part 2.json").write_text(
        json.dumps([{"id": "a", "name": "larger" * 100}])
    )
    (tmp_path / "x more/b.json").write_text('[{"id": "b"}]')
    deduplicated = deduplicate_documents(read_dump(spark, str(tmp_path)))
    assert rows(deduplicated, "id", "name") == [
        ("a", "first"),
        ("b", None),
        ("other", None),
    ]


@pytest.mark.parametrize(
    ("sound", "damaged"),
    [
        ("{}\n]\n", ""),
        ("{}\n]\n", "{"),
        (',\n{"id": "9"', '\n{"id": "9"'),
        ('"9",', '"9"} x'),
        ('"9"', '"9'),
    ],
)
def test_detects_malformed_json_anywhere_in_file(spark, tmp_path, sound, damaged):
    path = tmp_path / "cards.json"
    path.write_bytes(array_text("line_per_document").replace(sound, damaged).encode())
    with pytest.raises(InputError), refusing_malformed(str(path)):
        read_dump(spark, str(path)).write.parquet(str(tmp_path / "parsed"))


@pytest.mark.parametrize("content", MALFORMED_FILE_CONTENTS)
def test_malformed_file_fails_load_before_any_write(store, tmp_path, content):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump/good.json").write_text('[{"id": "g", "rarity": "common"}]')
    (tmp_path / "dump/bad.json").write_text(content)
    with pytest.raises(InputError):
        load_dump(store, str(tmp_path / "dump"))
    assert not Path(store.root).exists()


def test_read_dump_raises_when_file_listed_in_manifest_is_missing(spark, tmp_path):
    (tmp_path / "1.json").write_text("[]")
    (tmp_path / "_files.json").write_text('{"1.json": 2, "2.json": 2}')
    with pytest.raises(InputError, match="2.json"):
        read_dump(spark, str(tmp_path))


def test_snapshot_is_replaced_only_by_valid_delivery(spark, store, tmp_path):
    for name in ("first", "second"):
        write_dump(feed(make_card(name, prices={"usd": "1.50"})), str(tmp_path / name))
        land_snapshot(store, str(tmp_path / name))
    (tmp_path / "cut.json").write_text('[{"id": "third"}, {')
    (tmp_path / "error.json").write_text('{"object": "error", "status": 503}')
    for name in ("cut.json", "error.json", "never-came"):
        with pytest.raises(InputError):
            land_snapshot(store, str(tmp_path / name))
    assert rows(store.refresh().read(CARD_FEED), "id", "prices.usd") == [
        ("second", "1.50")
    ]
    assert rows(spark.read.parquet(f"{store.root}/card_feed"), "id") == [("second",)]
