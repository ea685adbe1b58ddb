"""A small synthetic forum dataset covering the edge cases that the raw tables allow.

Every foreign key is skewed, with one hot key in a third of the rows, and a third of each log table
consists of duplicates of one row. Any non-key column may be null, ids require 64 bits, timestamps
have ties, and text and tag strings are malformed.
"""

import random
from datetime import date, timedelta

from tests.support import parse_utc

_FIRST_ID = 2**60
_INVALID_TAGS = ["éclat", "ЗЫБЬ", "🧩", "ｚ", " sql", "a_b", "x\n"]
_TAGS = ["python", "dbt", "sql", "c#", "c++", ".net", *_INVALID_TAGS]
_EDGE_CASE_TAG_STRINGS = [
    "",
    "|",
    "||",
    "|python|",
    "Python",
    "DBT",
    "sql|sql",
    "a||b",
    "python ",
]
_TEXT_FRAGMENTS = [
    "<p>",
    "</p>",
    "<a\nhref='x'>",
    "<",
    ">",
    " ",
    "\t",
    "\r\n",
    " ",
    "word",
    "表",
    "🙂",
]
_BOUNDARY_TIMESTAMPS = [
    "1969-12-31 23:59:59.5",
    "2007-12-31 23:59:59.999999",
    "2008-01-01 00:00:00",
    "2009-12-31 23:59:59",
    "2010-01-01 00:00:00",
    "2021-03-14 02:30:00",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2025-09-27 23:59:59",
    "2025-09-30 23:59:59",
]
_ANSWER_DELAYS_SECONDS = [
    0,
    -0.5,
    0.999999,
    60,
    60,
    86_400,
    86_400.000001,
    500_000,
    -86_400,
]


def generate_edge_case_forum(seed: int = 1, size: int = 400) -> dict[str, list[dict]]:
    """Generate the raw tables for a forum with ``size`` questions."""
    return _ForumGenerator(seed, size).tables()


class _ForumGenerator:
    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.size = size
        self.user_ids = [_FIRST_ID + n for n in range(size // 8)]
        self.question_ids = [_FIRST_ID + 3 * n for n in range(size - 1)] + [-7]
        # The last answer shares its id with a question.
        self.answer_ids = [_FIRST_ID + 3 * n + 1 for n in range(size)] + [
            self.question_ids[5]
        ]

    def tables(self) -> dict[str, list[dict]]:
        questions = {id_: self.question(id_) for id_ in self.question_ids}
        answers = [self.answer(id_, questions) for id_ in self.answer_ids]
        post_ids = self.question_ids + self.answer_ids
        return {
            "posts_questions": list(questions.values()),
            "question_changes": self.log(
                self.change(n, questions) for n in range(self.size // 2)
            ),
            "posts_answers": self.log(answers),
            "forum_users": [self.user(id_) for id_ in self.user_ids[:-5]],
            "forum_tags": [
                self.tag(n, name) for n, name in enumerate([*_TAGS[:9], "Python", ""])
            ],
            "post_votes": self.log(
                self.vote(n, post_ids, questions) for n in range(self.size)
            ),
            "post_comments": self.log(
                self.row(n, post_id=self.skewed(post_ids), creation_date=self.time())
                for n in range(self.size)
            ),
            "user_badges": self.log(
                self.row(n, user_id=self.skewed(self.user_ids), date=self.time())
                for n in range(60)
            ),
        }

    def row(self, id_: int, **values) -> dict:
        return {"id": id_} | {
            k: v for k, v in values.items() if self.random.random() > 0.06
        }

    def log(self, rows) -> list[dict]:
        rows = list(rows)
        rows += self.random.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        self.random.shuffle(rows)
        return rows

    def skewed(self, ids: list[int]) -> int:
        return self.random.choices([ids[0], self.random.choice(ids), 404], [10, 19, 1])[
            0
        ]

    def counter(self) -> int:
        return self.random.choice([-1, 0, 0, 0, 1, 1, 2, 3, 40])

    def text(self) -> str:
        return "".join(
            self.random.choices(_TEXT_FRAGMENTS, k=self.random.randrange(15))
        )

    def time(self):
        if self.random.random() < 0.3:
            return parse_utc(self.random.choice(_BOUNDARY_TIMESTAMPS))
        days = self.random.uniform(0, self.random.choice([8, 6_000]))
        return parse_utc("2025-09-30") - timedelta(days=days)

    def tags(self) -> str:
        random_tags = "|".join(self.random.choices(_TAGS, k=self.random.randint(1, 7)))
        tag_index = self.random.randrange(12)
        candidates = [
            "python",
            self.random.choice(_EDGE_CASE_TAG_STRINGS),
            random_tags,
            f"t{tag_index}|t{tag_index + 1}",
        ]
        return self.random.choices(candidates, [6, 3, 6, 3])[0]

    def question(self, id_: int) -> dict:
        counters = [
            "score",
            "view_count",
            "answer_count",
            "comment_count",
            "favorite_count",
        ]
        return self.row(
            id_,
            title=self.text(),
            body=self.text(),
            accepted_answer_id=self.random.choice([None, self.skewed(self.answer_ids)]),
            creation_date=self.time(),
            last_activity_date=self.time(),
            last_edit_date=self.random.choice([None, self.time()]),
            owner_user_id=self.skewed(self.user_ids),
            tags=self.tags(),
            **{name: self.counter() for name in counters},
        )

    def answer(self, id_: int, questions: dict[int, dict]) -> dict:
        parent_id = self.skewed(self.question_ids)
        parent = questions.get(parent_id, {})
        if self.random.random() < 0.5:
            parent["accepted_answer_id"] = id_
        delay = timedelta(seconds=self.random.choice(_ANSWER_DELAYS_SECONDS))
        return self.row(
            id_,
            body=self.text(),
            parent_id=parent_id,
            creation_date=parent.get("creation_date", self.time()) + delay,
            owner_user_id=self.skewed(self.user_ids[1:]),
            score=self.counter(),
            comment_count=self.counter(),
        )

    def change(self, change_id: int, questions: dict[int, dict]) -> dict:
        id_ = self.random.choice(
            [self.skewed(self.question_ids)] * 4 + [change_id // 3]
        )
        new_question = self.question(id_)
        version = self.random.choice(
            [new_question, new_question | questions.get(id_, {})]
        )
        load_date = date(2025, 10, self.random.choice([1, 2, 9]))
        for column in ("creation_date", "last_edit_date"):
            if self.random.random() < 0.3:
                version[column] = parse_utc(str(load_date)) - timedelta(
                    hours=self.random.randrange(99)
                )
        is_deleted = self.random.random() < 0.2
        return version | {
            "change_id": change_id,
            "load_date": load_date,
            "is_deleted": is_deleted,
        }

    def vote(self, id_: int, post_ids: list[int], questions: dict[int, dict]) -> dict:
        post_id = self.skewed(post_ids)
        posted_at = questions.get(post_id, {}).get("creation_date", self.time())
        return self.row(
            id_,
            post_id=post_id,
            vote_type_id=self.random.choice([1, 2, 2, 2, 3, 5]),
            creation_date=posted_at + timedelta(days=self.random.randint(-1, 8)),
        )

    def user(self, id_: int) -> dict:
        return self.row(
            id_,
            display_name=self.text(),
            reputation=self.random.choice([-3, 0, 1, 9, 10, 999, 1_000, 10**15 - 1]),
            creation_date=self.time(),
            **{name: self.counter() for name in ("views", "up_votes", "down_votes")},
        )

    def tag(self, id_: int, name: str) -> dict:
        usage_count = self.random.choice([-1, 10_000, 10_001, 50_000, 50_000])
        return self.row(id_, count=usage_count) | {"tag_name": name}
