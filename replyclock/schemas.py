"""Schemas of the posts and users tables and of the XML dumps they come from.

Each dump attribute maps to one typed column. Ids are 64-bit, counters
32-bit, dates stay text (their readings live in :mod:`replyclock.functions`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_SPARK_TYPES = {"long": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}


@dataclass(frozen=True)
class DumpLayout:
    """How one line-per-row XML dump maps to a table.

    ``attributes`` lists (attribute, column, type) in table column order;
    ``id_attributes`` are the attributes that hold 64-bit keys and so are
    checked by the bad-id report; ``root`` is the dump's root element.
    """

    name: str
    root: str
    attributes: tuple[tuple[str, str, str], ...]
    id_attributes: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [column for _, column, _ in self.attributes]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(column, _SPARK_TYPES[kind], True) for _, column, kind in self.attributes]
        )

    def column_for(self, attribute: str) -> str:
        for attr, column, _ in self.attributes:
            if attr == attribute:
                return column
        raise KeyError(attribute)


# Attribute names of the posts dump, in table column order.
POSTS = DumpLayout(
    name="posts",
    root="posts",
    attributes=(
        ("Id", "post_id", "long"),
        ("PostTypeId", "post_type_id", "int"),
        ("AcceptedAnswerId", "accepted_answer_id", "long"),
        ("ParentId", "parent_id", "long"),
        ("CreationDate", "creation_date", "string"),
        ("OwnerUserId", "owner_user_id", "long"),
        ("Score", "score", "int"),
        ("ViewCount", "view_count", "int"),
        ("AnswerCount", "answer_count", "int"),
        ("CommentCount", "comment_count", "int"),
        ("Title", "title", "string"),
        ("Tags", "tags", "string"),
        ("Body", "body", "string"),
        ("LastActivityDate", "last_activity_date", "string"),
    ),
    id_attributes=("Id", "AcceptedAnswerId", "ParentId", "OwnerUserId"),
)

# Attribute names of the users dump, in table column order.
USERS = DumpLayout(
    name="users",
    root="users",
    attributes=(
        ("Id", "user_id", "long"),
        ("DisplayName", "display_name", "string"),
        ("Reputation", "reputation", "int"),
        ("CreationDate", "creation_date", "string"),
        ("LastAccessDate", "last_access_date", "string"),
        ("Location", "location", "string"),
        ("AboutMe", "about_me", "string"),
        ("Views", "views", "int"),
        ("UpVotes", "up_votes", "int"),
        ("DownVotes", "down_votes", "int"),
        ("AccountId", "account_id", "long"),
    ),
    id_attributes=("Id", "AccountId"),
)

POSTS_SCHEMA = POSTS.schema
USERS_SCHEMA = USERS.schema

# The ranking result every preset returns.
RANKING_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("display_name", T.StringType(), True),
        T.StructField("answer_speed", T.DoubleType(), True),
    ]
)
