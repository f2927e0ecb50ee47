"""Tests for normalising and flattening card documents."""

from cardlake.plans import normalise
from cardlake.schemas import CARD_FIELDS
from tests.builders import make_card, feed, make_df
from tests.compare import rows

ROOT_IMAGE = {"normal": "root.jpg"}


def test_conform_cards_adds_casts_and_drops_fields():
    documents = make_df(
        "id string, set string, power int, cmc string, foil boolean, card_faces array<struct<name string, extra int>>",
        [("a", "aaa", 3, "0.5", True, [{"name": "Front", "extra": 1}])],
    )
    conformed = normalise.conform_cards(documents)
    assert conformed.columns == list(CARD_FIELDS)
    assert rows(
        conformed,
        "set_code",
        "power",
        "cmc",
        "artist",
        "card_faces[0].name",
        "card_faces[0].cmc",
    ) == [("aaa", "3", 0.5, None, "Front", None)]


def test_deduplicate_keeps_first_document_per_id():
    documents = feed(
        make_card("a", name="later", feed_pos=9),
        make_card("a", name="first", feed_pos=-1),
        make_card("b", name="only"),
    )
    assert rows(normalise.deduplicate_documents(documents), "id", "name") == [
        ("a", "first"),
        ("b", "only"),
    ]


def test_project_cards_keeps_image_only_when_faces_are_null():
    documents = feed(
        make_card("plain", image_uris=ROOT_IMAGE),
        make_card("flip", image_uris=ROOT_IMAGE, card_faces=[{"name": "Top"}]),
        make_card("empty", image_uris=ROOT_IMAGE, card_faces=[]),
    )
    assert rows(normalise.project_cards(documents), "source_id", "image") == [
        ("empty", None),
        ("flip", None),
        ("plain", "root.jpg"),
    ]


def test_project_cards_preserves_strings_except_empty_mana_cost():
    documents = feed(
        make_card(
            "a",
            mana_cost="",
            oracle_text="",
            collector_number="007",
            power="*",
            loyalty="X",
            cmc=0.5,
        )
    )
    columns = (
        "mana_cost",
        "text",
        "collector_number",
        "power",
        "loyalty",
        "converted_cost",
    )
    assert rows(normalise.project_cards(documents), *columns) == [
        (None, "", "007", "*", "X", 0.5)
    ]


def test_faces_inherit_only_image_and_oracle_id_from_root():
    face_fields = {"oracle_id": "face", "cmc": 3.0, "mana_cost": "{3}"}
    documents = feed(
        make_card(
            "flip",
            image_uris=ROOT_IMAGE,
            oracle_id="root",
            cmc=2.0,
            card_faces=[{"power": "1"}, {"mana_cost": ""}],
        ),
        make_card(
            "reversible",
            card_faces=[
                face_fields | {"image_uris": {"normal": image}}
                for image in ("1.jpg", "2.jpg")
            ],
        ),
    )
    assert rows(
        normalise.flatten_faces(documents),
        "id",
        "face_index",
        "image",
        "oracle_id",
        "cmc",
        "mana_cost",
    ) == [
        ("flip", 1, "root.jpg", "root", None, None),
        ("flip", 2, "root.jpg", "root", None, None),
        ("reversible", 1, "1.jpg", "face", 3.0, "{3}"),
        ("reversible", 2, "2.jpg", "face", 3.0, "{3}"),
    ]


def test_faces_are_deduplicated_only_without_root_image():
    faces = [
        {"name": "A"},
        {"name": "A", "type_line": "Not compared"},
        {"name": "A", "mana_cost": ""},
        None,
    ]
    documents = feed(
        make_card("own", card_faces=faces),
        make_card("shared", card_faces=faces, image_uris={"normal": None}),
    )
    assert rows(normalise.flatten_faces(documents), "id", "face_index", "name") == [
        *[("own", 1, "A"), ("own", 2, "A"), ("own", 3, None)],
        *[
            ("shared", 1, "A"),
            ("shared", 2, "A"),
            ("shared", 3, "A"),
            ("shared", 4, None),
        ],
    ]


def test_flatten_links_keeps_duplicates_self_links_and_null_elements():
    self_link = {"object": "related_card", "component": "combo_piece", "id": "a"}
    documents = feed(
        make_card("a", all_parts=[self_link, self_link, None]),
        make_card("b", all_parts=[]),
        make_card("c"),
    )
    assert rows(normalise.flatten_links(documents)) == [
        ("a", None, None, None),
        *[("a", *self_link.values())] * 2,
    ]


def test_type_tokens_splits_on_every_space():
    tokens = normalise.type_tokens(
        feed(make_card("a", type_line="Minion  — Elf // Elf "))
    )
    assert [token for _, token in rows(tokens, "type_order", "type_name")] == [
        "Minion",
        "",
        "—",
        "Elf",
        "//",
        "Elf",
        "",
    ]


def test_type_tokens_falls_back_to_faces_only_when_root_type_line_is_null():
    faces = [{"type_line": "Fabled Relic"}, {}, {"type_line": "Relic"}]
    documents = feed(
        make_card("a", type_line=None, card_faces=faces),
        make_card("b", type_line="", card_faces=faces),
        make_card("c", type_line=None),
    )
    face_tokens = [("a", 1, "Fabled"), ("a", 2, "Relic"), ("a", 3, "Relic")]
    assert rows(normalise.type_tokens(documents)) == [*face_tokens, ("b", 1, "")]


def test_stage_feed_overwrites_previous_run_and_preserves_schemas(spark, store):
    normalise.stage_feed(store, feed(make_card("old", card_faces=[{"name": "Front"}])))
    counts = normalise.stage_feed(store, feed(make_card("a"), make_card("b")))
    assert rows(store.read(normalise.STAGED_CARDS), "source_id") == [("a",), ("b",)]
    assert counts[normalise.STAGED_FACES] == 0
    for table in normalise.STAGING_TABLES:
        assert dict(spark.read.parquet(*store.folders(table)).dtypes) == table.fields
