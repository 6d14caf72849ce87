"""Plain Python reference implementations of the operators."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import xxhash


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def find_spans(text: str, detectors: dict) -> list[str]:
    spans = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, is_valid)) in enumerate(detectors.items())
        for match in filter(is_valid, re.finditer(pattern, text))
    ]
    return [span for _, _, span in sorted(spans)]


def summarize_spans(text: str, detectors: dict) -> tuple:
    spans = find_spans(text, detectors)
    return (
        *(sum(span.startswith(f"{kind}:") for span in spans) for kind in detectors),
        sha256(",".join(spans)),
    )


def compute_quality_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_count = len(
        {
            start + i
            for start, gram in enumerate(trigrams)
            if counts[gram] > 1
            for i in range(3)
        }
    )
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * repeated_count > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )


def remove_repeated_spans(texts: dict[int, str], window_size: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return rows


def simhash(text: str) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for u, v in combinations(fingerprints, 2):
        if (
            fingerprints[u] ^ fingerprints[v]
        ).bit_count() <= max_distance and components[u] is not components[v]:
            merged = components[u] | components[v]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}
