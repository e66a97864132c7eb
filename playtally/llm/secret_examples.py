"""Training data for the secret tagger: corpus excerpts injected with a random credential or a hard negative.

All credentials are synthetic and are generated at runtime in publicly documented key formats.
"""

import re
import string
from random import Random

# In a template, <A:m-n> expands to m to n random characters from alphabet A, and <word> to a word from the excerpt.
ALPHABETS = {
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url": string.ascii_letters + string.digits + "-_",
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits * 2 + "!#$%&*",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digit": string.digits,
}

# Keys that are recognizable from their format alone.
KEY_TEMPLATES = (
    "ghp_<alnum:36-36>",
    "glpat-<url:20-20>",
    "xoxb-<digit:11-13>-<digit:11-13>-<alnum:24-24>",
    "sk_live_<alnum:24-32>",
    "sk-<alnum:32-48>",
    "AIza<url:35-35>",
    "ASIA<upper:16-16>",
    "eyJ<url:17-33>.eyJ<url:24-60>.<url:43-43>",
    "<base64:38-42>==",
    "<base64:40-40>",
    "<alnum:24-40>",
)
# Values that count as secrets only when the preceding context marks them as such.
PASSWORD_TEMPLATES = ("<mixed:9-16>", "<alnum:9-20>", "<lower:12-32>", "<HEX:32-40>")
# (prefix, suffix) pairs that surround a secret.
ASSIGNMENT_TEMPLATES = (
    ("password = '", "'"),
    ("PASSWORD=", ""),
    ("pwd=", ";"),
    ("db_pass: ", ""),
    ('passphrase = "', '"'),
    ('"client_secret": "', '",'),
    ("SECRET_KEY=", ""),
    ("access_key = ", ""),
    ("private_key: ", ""),
    ("Authorization: Bearer ", ""),
    ("the password is ", ""),
    ("--token ", ""),
    ("postgres://<word>:", "@<word>.example.com/<word>"),
)
HARD_NEGATIVE_TEMPLATES = (
    "version = <digit:1-2>.<digit:1-2>.<digit:1-3>",
    "id: <hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>",
    "https://<word>.example.com/<word>/<digit:3-6>?page=<digit:1-2>",
    "<word>.<digit:2-2>@mail<digit:1-1>.example.com",
    "<digit:2-3>.<digit:1-3>.<digit:1-3>.<digit:1-3>",
    "+1 (<digit:3-3>) <digit:3-3>-<digit:4-4>",
    "20<digit:2-2>-<digit:2-2>-<digit:2-2>T<digit:2-2>:<digit:2-2>:<digit:2-2>Z",
    "get<Word><Word><Word>(<word>)",
    "<Word><Word><Word><Word>",
    "<WORD><WORD><WORD>!!",
    "<WORD><WORD><WORD><WORD>",
    "<WORD>_<WORD>_<WORD>",
    "<word><word><word><word>",
    "<word>_<word> = <digit:1-8>",
    'name = "<word>"',
    "color: #<hex:6-6>;",
    "commit <hex:7-10>",
    "utf8 sha256 x86_64 base64",
    "token = None",
    "password: <word>",
    "the password is <word>",
    "key = <word>.<word>",
    "secret <word>",
    "/usr/<word>/<word><digit:1-2>/<word>.txt",
)

_CASE_CONVERTERS = {"word": str.lower, "Word": str.title, "WORD": str.upper}
_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)(?::(\d+)-(\d+))?>")


def inject_synthetic_example(
    excerpt: str, rng: Random
) -> tuple[str, list[tuple[int, int]]]:
    """Insert a credential or a hard negative at the start of the excerpt or after a whitespace character.

    Returns the new text and the span of the credential, if one was inserted.
    """
    words = re.findall("[a-z]{3,9}", excerpt) or ["value"]

    def render_template(template: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)

    def expand_placeholder(match: re.Match) -> str:
        if match[1] in ALPHABETS:
            return "".join(
                rng.choices(
                    ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
                )
            )
        return _CASE_CONVERTERS[match[1]](rng.choice(words))

    insert_pos = rng.choice(
        [0, *(whitespace.end() for whitespace in re.finditer(r"\s", excerpt))]
    )
    head = excerpt[:insert_pos]
    tail = rng.choice([" ", " ", "\n", ". ", ", "]) + excerpt[insert_pos:]
    random_value = rng.random()
    if random_value < 0.4:
        return head + render_template(rng.choice(HARD_NEGATIVE_TEMPLATES)) + tail, []
    prefix, suffix = map(
        render_template,
        rng.choice(ASSIGNMENT_TEMPLATES) if random_value < 0.75 else ("", ""),
    )
    secret = render_template(
        rng.choice(PASSWORD_TEMPLATES if random_value < 0.6 else KEY_TEMPLATES)
    )
    start = len(head + prefix)
    return head + prefix + secret + suffix + tail, [(start, start + len(secret))]
