"""Codes used in the site's post and vote exports."""

# Sentinel for an unknown post, user or vote type.
UNKNOWN = -1

# System-generated placeholder posts included in the exports.
ARTIFICIAL_POST_IDS = (1000000001, 1000000010)

# Vote type codes.
UP_VOTE_TYPES = (2, 18, 20, 21, 32)
DOWN_VOTE_TYPES = (3, 33)
FAVOURITE = 5
BOUNTY_START = 8
BOUNTY_CLOSE = 9
TYPES_WITH_USER = (FAVOURITE, BOUNTY_START)
TYPES_WITH_BOUNTY = (BOUNTY_START, BOUNTY_CLOSE)

# Post type codes and their display names.
QUESTION = 1
ANSWER = 2
POST_TYPE_NAMES = {
    1: "Question",
    2: "Answer",
    3: "Orphaned Tag Wiki",
    4: "Tag Wiki Excerpt",
    5: "Tag Wiki",
    6: "Moderator Nomination",
    7: "Wiki Placeholder",
    8: "Privilege Wiki",
    9: "Article",
    10: "Help Article",
    12: "Collection",
    13: "Moderator Questionnaire Response",
    14: "Announcement",
    15: "Collective Discussion",
    17: "Collective Collection",
}
OTHER_POST_TYPE = "Other"
