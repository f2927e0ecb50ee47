"""Generate a small test dataset made up mostly of edge cases.

All data is synthetic, including the password hashes and the malformed JSON.
Values are sampled from short lists, so nulls, duplicates, ties and near matches occur in many combinations.
"""

import json
import random
from datetime import date, timedelta

import pyarrow.parquet as pq

from cardlake import tables
from tests.builders import START, make_arrow_table, make_response, to_upstream_document

TEXTS = [
    None,
    "",
    " ",
    "007",
    "X",
    "Ember",
    "ember",
    "Ember ",
    'say "hi"\n\\',
    "é",
    "é",
    "～",
    "🜂",
]
WORDS = ["Fabled", "Minion", "Clockwork", "Relic", "relic", "—", "//", "", "🜂", "～"]
CODES = ["aaa", "AAA", "bbb", "b b", "17", "é", "", "ccc", "ddd"]
SET_TYPES = ["core", "Core", "", "a/b=é", "7"]
RARITIES = ["common", "rare", "Rare", ""]
LAYOUTS = ["normal", "flip", "split"]
PRICES = [
    None,
    "0",
    "1",
    "1.5",
    "1.50",
    "0.05",
    "999999999.99",
    "1.234",
    "-1",
    "1e2",
    " 1",
    "1\n",
    ".5",
    "١",
]
CARD_IDS = [f"c{number}" for number in range(70)] + ["", "C1", "c1 ", "🜂", "～", 'q"\\']
SET_IDS = [f"s{number}" for number in range(14)]
DATES = [None, "2020-02-29", "2021-03-04", "2021-02-29", "2020-2-3", "2020", 20200101]
NUMBERS = [None, "7", "007", "8", "9★", "10", "11", "12"]
USERNAMES = [
    None,
    "",
    "short",
    "      ",
    "player",
    "Player",
    "player ",
    "🜂🜂🜂",
    "🜂🜂🜂🜂🜂🜂",
    "ééé",
]
USERNAMES += [f"player-{number}" for number in range(12)]

BAD_ENTRIES = [
    *(
        '["aaa", 17, 1]',
        '[17, "c1", 1]',
        '[null, "c1", 1]',
        '["aaa", "c1"]',
        '["aaa", "c1", 1, 1]',
        "null",
        "[]",
    ),
    *(
        '"aaa"',
        '{"a": 1}',
        '["aaa", ["c1"], 1]',
        '[true, "c1", 1]',
        '["aaa", "c1", 007]',
    ),
    *(
        f'["aaa", "c1", {amount}]'
        for amount in (
            "1.0",
            "1e2",
            "null",
            "true",
            '"+1"',
            '" 1"',
            '"1\\n"',
            '""',
            "[1]",
        )
    ),
    *('["aaa", "c1", 1000000000]', '["aaa", "c1", "1.5"]', '["aaa", "c1", "١"]'),
]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"ids": null}',
    '{"ids": {}}',
    '{"IDS": []}',
    "{'ids': []}",
]
BAD_PAYLOADS += [
    '{"ids": []} x',
    '{"ids": []}{}',
    '{"ids": [["aaa", "c1", 1]]',
    '[{"ids": []}]',
    '{"ids": "[]"}',
]
BAD_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "{}",
    '{"data": null}',
    '{"data": {}}',
    '{"data": "[]"}',
    '{"data": []} x',
]
BAD_BODIES += [
    '{"data": [{"id": "c1"}]',
    '{"data": [{"id": "c1"}], "has_more": tr',
    '[{"data": []}]',
    "{'data': []}",
]


class _TestDataGenerator(random.Random):
    def maybe(self, value, probability: float = 0.85):
        return value if self.random() < probability else None

    def some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self.randint(0, max_size))]

    def with_copies(self, rows: list) -> list:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 4) if rows else []
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def texts(self, *names: str) -> dict:
        return {name: self.choice(TEXTS) for name in names}

    def image(self):
        return self.maybe(
            {
                "small": self.choice(TEXTS),
                "normal": self.choice([None, "a.jpg", "b.jpg"]),
            },
            0.6,
        )

    def type_line(self):
        return self.maybe(
            " ".join(self.choices([*WORDS, "Fresh", "a b"], k=self.randint(1, 5))), 0.7
        )

    def faces(self) -> list:
        base = self.texts(
            "object",
            "name",
            "mana_cost",
            "oracle_text",
            "flavor_text",
            "loyalty",
            "oracle_id",
            "power",
        )
        base |= {"cmc": self.choice([None, 0.5]), "image_uris": self.image()}
        overrides = [
            {},
            {},
            {"mana_cost": ""},
            {"mana_cost": None},
            {"oracle_id": "o"},
            {"image_uris": self.image()},
        ]
        return self.some(
            lambda: self.maybe(
                base | self.choice(overrides) | {"type_line": self.type_line()}
            ),
            4,
        )

    def link(self) -> dict:
        return {
            "object": self.maybe("related_card"),
            "component": self.choice([None, "token", "token", "combo_piece"]),
        }

    def document(self) -> dict:
        def make_part() -> dict | None:
            return self.maybe(self.link() | {"id": self.maybe(self.choice(CARD_IDS))})

        parts = self.with_copies(self.some(make_part, 5))
        return self.texts(
            "name",
            "mana_cost",
            "oracle_text",
            "flavor_text",
            "artist",
            "power",
            "oracle_id",
        ) | {
            "id": self.choice(CARD_IDS),
            "collector_number": self.choice(NUMBERS),
            "cmc": self.choice([None, 0.0, 0.5, 1e6]),
            "rarity": self.maybe(self.choice([*RARITIES, "fresh"])),
            "layout": self.maybe(self.choice(LAYOUTS)),
            "type_line": self.type_line(),
            "image_uris": self.image(),
            "card_faces": self.maybe(self.faces(), 0.6),
            "all_parts": self.maybe(parts, 0.6),
            "set_code": self.maybe(self.choice([*CODES, "nowhere"])),
            "set_id": self.maybe(self.choice(SET_IDS), 0.3),
            "set_name": self.choice(TEXTS),
            "set_type": self.maybe(self.choice([*SET_TYPES, "fresh"])),
            "colors": self.maybe(
                self.some(lambda: self.choice([None, "A", "E", "'"]), 3)
            ),
            "prices": self.maybe({"usd": self.choice(PRICES)}),
        }

    def feed(self) -> list[dict]:
        documents = self.with_copies([self.document() for _ in range(110)])
        positions = self.sample(range(-50, 500), len(documents))
        return [
            document | {"feed_pos": position}
            for document, position in zip(documents, positions, strict=True)
        ]

    def set_list(self) -> dict:
        def make_entry():
            code = self.maybe(self.choice(CODES))
            return self.texts("name", "icon_svg_uri") | {
                "id": self.maybe(self.choice([*SET_IDS, "late-1", "late-2", "late-3"])),
                "code": code,
                "set_type": self.maybe(self.choice([*SET_TYPES, "listed"])),
                "search_uri": self.maybe(f"{code}/0"),
                "released_at": self.choice(DATES),
                "card_count": self.choice(
                    [None, 0, -1, 3, 4, 5, 6, 7, 8, 9, 10, "5", 5.0, [5]]
                ),
            }

        return {
            "data": [make_entry() for _ in range(8)]
            + self.choice([[], [None], [3, "x", []]])
        }

    def card_page(self, code: str) -> dict:
        def make_document():
            common = {
                "name": self.choice(["A", "A", None]),
                "oracle_text": None,
                "type_line": "",
                "rarity": "rare",
            }
            drift = self.choice(
                [
                    {},
                    {},
                    {},
                    {"power": 3},
                    {"power": 1.5},
                    {"id": None},
                    {"Name": 1},
                    {"cmc": {"a": 1}},
                ]
            )
            fields = (
                to_upstream_document(self.document())
                | (common if self.random() < 0.7 else {})
                | drift
            )
            return {
                key: value
                for key, value in fields.items()
                if value is not None or self.random() < 0.5
            }

        has_more = self.choice([True] * 5 + [False, None, "true"])
        next_page = f"{code}/{self.randrange(5)}"
        data = self.some(make_document, 8) + self.choice([[], [], [None], [3, "x"]])
        self.shuffle(data)
        return {"has_more": has_more, "data": data, "next_page": self.maybe(next_page)}

    def responses(self) -> list[dict]:
        rows = [make_response(number, self.set_list()) for number in range(0, 90, 20)]
        for number in range(1, 180, 2):
            code = self.maybe(self.choice(CODES), 0.95)
            body = (
                self.card_page(code)
                if self.random() < 0.85
                else self.choice(BAD_BODIES)
            )
            metadata = {
                "status_code": self.choice([200] * 10 + [None, 503]),
                "fetched_at": START + timedelta(self.randrange(4)),
            }
            rows.append(
                make_response(
                    number, body, code, f"{code}/{self.randrange(4)}", **metadata
                )
            )
        return rows

    def catalog(self, documents: list[dict]) -> dict:
        names_by_kind = {
            "set_type": SET_TYPES,
            "rarity": RARITIES,
            "layout": LAYOUTS[:2],
            "card_type": WORDS,
        }
        lookups = self.with_copies(
            [(kind, name) for kind, values in names_by_kind.items() for name in values]
        )
        pick_lookup_id = lambda: self.randint(1, len(lookups) + 1)
        card_ids = self.sample(range(-5, 200), 45)

        def make_set_row(number: int) -> dict:
            keys = {
                "id": 3 * number,
                "source_id": SET_IDS[number],
                "set_type_id": pick_lookup_id(),
            }
            release_date = self.maybe(date(2020, 1, self.randint(1, 3)), 0.6)
            return (
                keys
                | self.texts("name", "icon")
                | {"shorthand": CODES[number % 6], "release_date": release_date}
            )

        def make_card_row(card_id: int, source_id: str) -> dict:
            keys = {
                "card_set_id": 3 * self.randrange(8),
                "rarity_id": pick_lookup_id(),
                "layout_id": pick_lookup_id(),
            }
            candidates = [
                document for document in documents if document["id"] == source_id
            ] or [self.document()]
            document = self.choice(candidates)
            column_to_field = {
                "text": "oracle_text",
                "flavor": "flavor_text",
                "converted_cost": "cmc",
            }
            renamed = {
                column: document[field] for column, field in column_to_field.items()
            }
            return document | renamed | keys | {"id": card_id, "source_id": source_id}

        def make_face_row() -> dict:
            keys = {
                "card_id": self.choice([*card_ids[:20], 999]),
                "face_index": self.randint(1, 3),
            }
            return keys | self.texts("name", "oracle_text", "oracle_id", "image")

        def make_link_row() -> dict:
            card_id = self.maybe(self.choice([*card_ids, 999]))
            related_card = self.maybe(self.choice(CARD_IDS))
            keys = {"card_id": card_id, "related_card": related_card}
            return self.link() | keys

        def make_type_rows(card_id: int | None) -> list[tuple]:
            return [
                (card_id, self.maybe(pick_lookup_id(), 0.95), self.randint(1, 30))
                for _ in range(self.randint(0, 12))
            ]

        return {
            tables.LOOKUPS: [(number, *row) for number, row in enumerate(lookups, 1)],
            tables.SETS: [make_set_row(number) for number in range(7)],
            tables.CARDS: [
                make_card_row(*ids)
                for ids in zip(card_ids, self.sample(CARD_IDS, 45), strict=True)
            ],
            tables.FACES: self.with_copies([make_face_row() for _ in range(30)]),
            tables.LINKS: self.with_copies([make_link_row() for _ in range(80)]),
            tables.TYPE_LINES: [
                row
                for card_id in [*card_ids[5:], None, 999]
                for row in make_type_rows(card_id)
            ],
        }

    def holdings(self, cards: list[dict]) -> list[tuple]:
        card_ids = [card["id"] for card in cards] + [999]
        decks = [self.sample(card_ids, size) for size in (1, 3, 10, 11, 15, 40)]
        rows = []
        for user_id in range(-2, 40):
            extras = {
                card_id: self.choice([-2, 0, 1, 5])
                for card_id in self.sample(card_ids, self.randint(0, 3))
            }
            quantities = {
                card_id: self.randint(1, 3) for card_id in self.choice(decks)
            } | extras
            rows += [
                (user_id, card_id, quantity) for card_id, quantity in quantities.items()
            ]
        return rows

    def requests(
        self, cards: list[dict], sets: list[dict], documents: list[dict]
    ) -> list[dict]:
        codes_by_set_id = {row["id"]: row["shorthand"] for row in sets}

        def make_entry() -> str:
            card = self.choice(cards[:12])
            document = self.choice(documents)
            code = codes_by_set_id.get(card["card_set_id"], "aaa")
            card_keys = [(code, card["source_id"])] * 12 + [
                (code, card["collector_number"])
            ] * 4
            card_keys += [(document["set_code"], document["id"])] * 3 + [
                ("aaa ", card["source_id"]),
                (code, "none"),
            ]
            amount = self.choice(
                [1, 1, 2, -1, -2, -3, 0, "2", "-007", 999999999, -999999999]
            )
            entry_json = json.dumps(
                [*self.choice(card_keys), amount], ensure_ascii=self.random() < 0.5
            )
            return entry_json if self.random() < 0.92 else self.choice(BAD_ENTRIES)

        def make_payload() -> str | None:
            template = self.choice(
                ['{"ids":[%s]}', ' {\n"note": {"ids": 1}, "ids" : [ %s ] } ']
            )
            return (
                template % ",".join(self.some(make_entry, 3))
                if self.random() < 0.92
                else self.choice(BAD_PAYLOADS)
            )

        def make_timestamp():
            day = self.choice([-1, 0, 30, 31, 119])
            return START + timedelta(
                day,
                minutes=15 * self.randint(-6, 6),
                microseconds=self.choice([0, 0, 1]),
            )

        user_ids = [None, 77, -2, 0, 1, 1, 1, 1, 2, 3, 4]
        rows = [
            (3 * number - 60, make_timestamp(), self.choice(user_ids), make_payload())
            for number in range(700)
        ]
        return self.with_copies(
            rows
            + [
                (9000 + user, make_timestamp(), user, make_payload())
                for user in range(5, 25)
            ]
        )

    def signups(self) -> list[tuple]:
        lengths = [None, 5, 6, 7, 20]
        return self.with_copies(
            [
                (
                    number,
                    START - timedelta(number),
                    self.choice(USERNAMES),
                    self.choice(lengths),
                    self.maybe("h"),
                )
                for number in range(90)
            ]
        )


def write_tables(output_dir: str, seed: int) -> None:
    """Write all twelve tables as Parquet files."""
    generator = _TestDataGenerator(seed)
    documents = generator.feed()
    table_rows = generator.catalog(documents)
    table_rows |= {
        tables.CARD_FEED: documents,
        tables.API_RESPONSES: generator.responses(),
        tables.HOLDINGS: generator.holdings(table_rows[tables.CARDS]),
        tables.COLLECTION_REQUESTS: generator.requests(
            table_rows[tables.CARDS], table_rows[tables.SETS], documents
        ),
        tables.ACCOUNT_REQUESTS: generator.signups(),
        tables.ACCOUNTS: [
            (
                user,
                f"U{user}",
                generator.choice(USERNAMES[-5:] + [f"old-{user}"] * 9),
                "h",
            )
            for user in range(-2, 30)
        ],
    }
    for table, rows in table_rows.items():
        pq.write_table(
            make_arrow_table(table, rows), f"{output_dir}/{table.name}.parquet"
        )
