"""Heuristics for classifying page elements by their class names, ids, roles and headings.

Boilerplate (also called page furniture) is everything on a page except the article.
"""

import re
from functools import lru_cache

# Tokens found in class names, ids and roles, grouped by what they usually indicate.
CONTENT_TOKENS = frozenset(
    "article body content entry main post prose story text".split()
)
ADVERT_TOKENS = frozenset("ad ads adsbygoogle advert advertisement".split())
BOILERPLATE_TOKENS = ADVERT_TOKENS | frozenset(
    """alert aside banner complementary consent contentinfo copyright dialog disclaimer discussion
    foot gdpr login masthead modal navigation notice pager pagination popup promo recommended
    replies reply search side signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Stems that indicate boilerplate even inside compound tokens, such as "topnav" or "commentlist".
BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ary|ator)|cookie|disqus|footer|menu$|nav(bar)?$|newsletter"
    "|^related|^share(?!d$|holder)|sidebar"
)
# Headings that introduce a boilerplate section, in English, French, German and Spanish.
BOILERPLATE_TITLE_PATTERN = re.compile(
    r"[\d\W]*(((reader|user)s?'? )?comments?|replies|leave a (comment|reply)|advertisement"
    r"|related (articles|posts|stories)|share this|commentaires?|kommentare?|comentarios?)[\d\W]*",
    re.IGNORECASE,
)
# Classes such as "has-sidebar" or "tag-social" describe page state or topic, not an element's role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(has|no|with|without|tag|category)[-_]\S*")
TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def tokenize_names(names: str) -> frozenset[str]:
    """Split space-separated names into lowercase tokens, ignoring modifier classes."""
    return frozenset(
        map(str.lower, TOKEN_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", names)))
    )


@lru_cache(4096)
def names_furniture(tokens: frozenset[str]) -> bool:
    """Return whether any token indicates boilerplate."""
    return any(
        token in BOILERPLATE_TOKENS or BOILERPLATE_STEM_PATTERN.search(token)
        for token in tokens
    )
