"""Small synthetic input tables in which nearly every row is an edge case.

Values are sampled from short lists, so ties, identical timestamps and duplicates are common. IDs may be negative,
timestamps fall on both sides of the Unix epoch, and strings are deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from mealmill.vocabulary import ANALYSIS_FIELDS, NUTRIENTS

USERS = [-(2**62), -1, 0, 7, 7, 7, 2**62]
FOOD_NAMES = [
    "rice",
    "Rice",
    "rice ",
    "wild rice",
    "",
    " ",
    "100% rye",
    "crêpe",
    "cre\u0302pe",
    "😀 bowl",
    "ｚ bowl",
]
NAMES = [
    *FOOD_NAMES,
    None,
    "\tRICE\u3000",
    "ice",
    "bowl",
    "%",
    "e",
    "fried rice",
    "wild ricee",
    "gruel",
    "gruel",
]
TEXTS = [
    None,
    "",
    "7",
    "12.25g",
    " 7 g\t",
    "1,250 kcal",
    "-5",
    ".5",
    "N/A",
    "२५०",
    "1e3",
    "7/10",
    "nan",
    "0",
    "900",
]
NUMBERS = [0.0, -1.5, 0.25, 0.35, 12.0, 99.75, 300.5, 1200.0]
LISTS = [
    None,
    [],
    [None],
    ["None"],
    ["Egg", " none"],
    ["egg", "DAIRY", "Gluten", "", "egg"],
    ["Gluten", "Fish", "Egg"],
]
CUISINES = [None, "", " ", "Asian", "Asian", "Asian", "asian"]
SETTINGS = {
    "weight": [None, None, 80.5, 1.0, 60.0, 0.0],
    "height": [None, None, 180.0, 1.0],
    "age": [None, None, 40, 1, 2**31 - 1],
    "gender": [None, "Male", "Female", "male"],
    "activity": [None, None, "Sedentary", "Very Active", "Light", "lazy"],
    "lang": [None, "English", "Hindi", ""],
    "diet": [None, "Vegan", "Gluten-Free", "Vegetarian", "vegan"],
}
ACTION_TYPES = [
    None,
    "OPEN",
    *["open", "favorite", "favorite", "unfavorite", "log_meal", "quick_add"] * 3,
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp(days=(-9, -2, -1, 0, 0, 0, 1, 4, 30)) -> datetime:
        offset = timedelta(
            days=choice(days),
            minutes=choice([0, 0, 10, 30, 60]),
            microseconds=choice([0, 0, 0, 1, -1]),
        )
        return datetime(1970, 1, 1, tzinfo=timezone.utc) + offset

    def make_events(
        id_column: str, count: int, make_fields, id_step: int = 1
    ) -> list[dict]:
        return [
            {
                id_column: event_id,
                "user_id": choice(USERS),
                "ts": make_timestamp(),
                "received_at": make_timestamp(),
                **make_fields(),
            }
            for event_id in range(-5, count * id_step - 5, id_step)
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rows[::7] + rows[:1] * (len(rows) // 2)

    def make_settings() -> dict:
        return {name: choice(options) for name, options in SETTINGS.items()}

    def make_food() -> dict:
        return {
            **{name: choice(NUMBERS) for name in NUTRIENTS},
            "allergens": choice(LISTS),
            "cuisine": choice(CUISINES),
        }

    def make_catalog_file() -> dict:
        entries = {
            name: make_food()
            for name in rng.sample([*FOOD_NAMES, "gruel", "new"], rng.randint(0, 3))
        }
        for fields in entries.values():
            fields.pop(choice(["allergens", "cuisine", "fat", *[None] * 5]), None)
        body = json.dumps(entries, indent=1)
        return {
            "published_at": make_timestamp(),
            "body": choice([body] * 6 + [None, body[:-1], f"[{body}]"]),
        }

    def make_analysis() -> dict:
        list_fields = {
            name: choice(LISTS)
            for name in ("ingredients", "allergens", "health_concerns")
        }
        nutrients = choice([None, *[{name: choice(TEXTS) for name in NUTRIENTS}] * 5])
        text_fields = {
            "name": choice(NAMES),
            "cuisine": choice(CUISINES),
            "health_score": choice(TEXTS),
        }
        return {**text_fields, "nutrients": nutrients, **list_fields}

    def make_stored_analysis() -> dict:
        numeric_nutrients = choice([None, {}, {choice(NUTRIENTS): choice(NUMBERS)}])
        return {
            **choice(meals),
            "nutrients_num": numeric_nutrients,
            "json_keys": choice([None, [None], list(ANALYSIS_FIELDS)]),
        }

    def make_reply() -> dict:
        fields = {
            **make_analysis(),
            choice([*ANALYSIS_FIELDS, "note"]): choice(
                [5, True, "x", [1], {"calories": 2.5}]
            ),
        }
        fields.pop(choice([*ANALYSIS_FIELDS]), None)
        text = json.dumps(fields)
        raw_text = choice(
            [text] * 8 + [f"Here: {text}!", None, "", text[:-1], text + text]
        )
        return {"upload_id": choice([None, *range(-5, 9)]), "raw_text": raw_text}

    def make_action() -> dict:
        target = choice(history)
        ids = {
            column: target[column]
            for column in choice(
                [[], ["analysis_id"], *[["analysis_id", "user_id"]] * 6]
            )
        }
        return {
            "action_type": choice(ACTION_TYPES),
            "amount": choice([None, 0, -5, 300, 2**40]),
            **ids,
        }

    def make_upload() -> dict:
        return {
            "file_name": choice(["a.JPG", "b.gif"]),
            "size_bytes": 1,
            "content": choice([None, b"", b"a", b"a", b"b"]),
        }

    def make_summary() -> dict:
        text_fields = {
            "summary_text": choice([None, "", " ", " ok\n"]),
            "error_text": choice([None, None, ""]),
        }
        return {"analysis_id": rng.randint(-8, 8), **text_fields}

    meals = [make_analysis() for _ in range(60)]
    history = make_events("analysis_id", 300, make_stored_analysis)
    actions = make_events("action_id", 500, make_action)
    for row, action_type in zip(
        actions[1::40], ["clear_history", "clear_log", "clear_favorites"] * 3
    ):
        row.update(action_type=action_type, ts=make_timestamp(days=(-2, -1)))
    log = make_events("entry_id", 400, lambda: {"calories": choice([None, *NUMBERS])})
    for row in log[1::10]:
        row.update(user_id=rng.randint(1, 20))
    return {
        "foods": [{"food_name": name, **make_food()} for name in FOOD_NAMES],
        "catalog_files": make_events("file_id", 20, make_catalog_file),
        "user_profiles": [
            {"user_id": user_id, **make_settings()} for user_id in (-1, 0, 5, 2**62)
        ],
        "profile_edits": with_duplicates(make_events("edit_id", 30, make_settings)),
        "uploads": make_events("upload_id", 12, make_upload),
        "replies": with_duplicates(
            make_events("analysis_id", 200, make_reply, id_step=3)
        ),
        "meal_history": history,
        "user_actions": with_duplicates(actions),
        "calorie_log": with_duplicates(log),
        "comparisons": make_events(
            "pair_id", 80, lambda: {"name_1": choice(NAMES), "name_2": choice(NAMES)}
        ),
        "searches": make_events(
            "search_id", 40, lambda: {"search_text": choice(NAMES)}
        ),
        "summaries": make_events("summary_id", 60, make_summary),
    }
