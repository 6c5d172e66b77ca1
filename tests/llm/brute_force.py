"""Brute-force reference implementations of the corpus operators, intended for small inputs."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import regex
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def remove_repeated_bytes(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Remove repeated byte windows and return each text's removed spans and remaining bytes."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    results = []
    for text in texts:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                removed[i : i + window] = True
        spans = [match.span() for match in re.finditer(b"\x01+", removed.tobytes())]
        results.append((spans, np.frombuffer(text, np.uint8)[~removed].tobytes()))
    return results


def deduplicate_substrings(
    texts: list[str | None], min_chars: int, min_documents: int
) -> list[str | None]:
    """Deduplicate line sequences, using a suffix trie to find the longest earlier match."""
    trie, results = {}, []
    doc_freq = Counter(
        x for text in texts for x in set((text or "").split("\n")) if x.strip()
    )
    for text in texts:
        lines, deleted = (text or "").split("\n"), set()
        for start in range(len(lines) if text is not None else 0):
            node, end = trie, start
            for line in lines[start:]:
                end += line in node
                node = node.setdefault(line, {})
            if sum(len(line) + 1 for line in lines[start:end]) >= min_chars:
                deleted.update(range(start, end))
            elif end > start and doc_freq[lines[start]] >= min_documents:
                deleted.add(start)
        results.append(
            text and "\n".join(x for i, x in enumerate(lines) if i not in deleted)
        )
    return results


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def simhash_components(fingerprints: list[int], radius: int) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    labels = np.full(len(fingerprints), -1)
    for root in range(len(values)):
        stack = [root] if labels[root] < 0 else []
        while stack:
            is_neighbour = (
                np.bitwise_count(values ^ values[stack.pop()]) <= radius
            ) & (labels < 0)
            labels[is_neighbour] = root
            stack += np.flatnonzero(is_neighbour).tolist()
    return labels.tolist()


def substring_distance(passage: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for char in passage:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(prev_row[i] + (char != text_char), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return min(row)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None, size: int = 5) -> set[tuple]:
    words = WORD_PATTERN.findall(ascii_lower(text))
    shingles = {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    }
    return shingles - {()}


def jaccard_links(sets: list[set], min_percent: int) -> list[tuple[int, int, int, int]]:
    """Return (i, j, intersection size, union size) for pairs that meet the Jaccard threshold."""
    return [
        (i, j, overlap, union)
        for i, j in combinations(range(len(sets)), 2)
        if (overlap := len(sets[i] & sets[j]))
        and 100 * overlap
        >= min_percent * (union := len(sets[i]) + len(sets[j]) - overlap)
    ]


def jaccard_components(
    rows: list[dict], size: int = 5, min_percent: int = 80
) -> list[tuple]:
    sets = [shingle_set(row["text"], size) for row in rows]
    components = [{index} for index in range(len(rows))]
    for i, j, *_ in jaccard_links(sets, min_percent):
        if j not in components[i]:
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    ids = [row["doc_id"] for row in rows]
    min_ids = [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
    return list(zip(ids, map(len, sets), min_ids, strict=True))


def periodic_runs(words: list, min_words: int = 6, min_repeats: int = 4) -> list[tuple]:
    """Return (start, length, period) for each run by testing every period at every position."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        for match in re.finditer(
            b"\x01+", (codes[period:] == codes[:-period]).tobytes()
        ):
            length = len(match[0]) + period
            if length >= max(min_words, min_repeats * period):
                min_periods.setdefault((match.start(), length), period)
    return sorted(
        ((*run, period) for run, period in min_periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def collapsed_text(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def summarize_periodic_runs(words: list[str]) -> tuple:
    runs = periodic_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    runs_csv = "".join(",".join(map(str, run)) + "\n" for run in runs)
    digests = (
        sha256(text.encode()).hexdigest()
        for text in (runs_csv, collapsed_text(words, runs))
    )
    return len(runs), *stats, *digests


def collocations(
    rows: list[dict], max_words: int, min_count: int, fragment_percent: int, top_k: int
) -> list[tuple]:
    """Return (language, rank, phrase, count, left count, right count, total words, score) rows."""

    def get_ngrams(words: tuple) -> list[tuple]:
        sizes = range(1, max_words + 1)
        return [
            words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
        ]

    counts_by_lang, results = defaultdict(Counter), []
    for row in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(row["text"])):
            lang = "und" if row["lang"] is None else row["lang"]
            counts_by_lang[lang].update(
                get_ngrams(tuple(WORD_PATTERN.findall(segment)))
            )
    for lang, counts in counts_by_lang.items():
        total = sum(count for words, count in counts.items() if len(words) == 1)
        phrases = {
            words for words, count in counts.items() if words[1:] and count >= min_count
        }
        fragments = {
            ngram
            for words in phrases
            for ngram in get_ngrams(words)
            if ngram != words
            and 100 * counts[words] >= fragment_percent * counts[ngram]
        }
        scored = []
        for words in phrases - fragments:
            numerator = 1000 * counts[words] * total
            split_counts = [
                (counts[words[:i]], counts[words[i:]]) for i in range(1, len(words))
            ]
            scores = [numerator // (left * right) for left, right in split_counts]
            weakest_split = split_counts[scores.index(min(scores))]
            scored.append(
                (" ".join(words), counts[words], *weakest_split, total, min(scores))
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return results


def shared_word_spans(rows: list[dict], window: int) -> list[list[tuple]]:
    """Return each row's word spans covered by n-grams that also occur in another document."""
    texts = [WORD_PATTERN.findall(row["text"] or "") for row in rows]
    docs_by_ngram = defaultdict(set)
    doc_ngrams = [
        [tuple(t[i : i + window]) for i in range(len(t) - window + 1)] for t in texts
    ]
    for row, ngrams in zip(rows, doc_ngrams, strict=True):
        for ngram in ngrams:
            docs_by_ngram[ngram].add((row["doc_id"], row["text"]))
    results = []
    for text, ngrams in zip(texts, doc_ngrams, strict=True):
        covered = np.zeros(len(text), bool)
        for i, ngram in enumerate(ngrams):
            covered[i : i + window] |= len(docs_by_ngram[ngram]) > 1
        results.append(
            [match.span() for match in re.finditer(b"\x01+", covered.tobytes())]
        )
    return results


def tree_matching_size(left, right) -> int:
    """Compute simple tree matching recursively, with a full DP table over each pair's children."""
    if left.label != right.label:
        return 0
    row = [0] * (len(right.children) + 1)
    for left_child in left.children:
        prev_row, row = row, [0]
        for i, right_child in enumerate(right.children):
            row.append(
                max(
                    row[-1],
                    prev_row[i + 1],
                    prev_row[i] + tree_matching_size(left_child, right_child),
                )
            )
    return 1 + row[-1]


def word_features(word: str) -> list[int]:
    """Return feature hashes for the whole word, followed by its prefix and suffix n-grams."""
    multiplier = 0x9E3779B97F4A7C15
    sizes = range(3, min(len(word), 7) + 1)
    features = [
        (0, word),
        *((1, word[:n]) for n in sizes),
        *((2, word[-n:]) for n in sizes),
    ]
    hashes = (
        (
            kind
            + sum(
                ord(char) * pow(multiplier, i, 2**64) for i, char in enumerate(ngram, 1)
            )
        )
        % 2**64
        for kind, ngram in features
    )
    return [(value ^ value >> 32) * multiplier % 2**64 >> 42 for value in hashes]


def max_passage_score(text: str | None, weights: dict[int, float]) -> float:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    word_scores = {
        word: sum(weights.get(n, 0) for n in word_features(word)) for word in set(words)
    }
    passages = (
        set(words[i : i + 256]) for i in range(0, max(len(words) - 128, 1), 128)
    )
    ranked = (
        sorted(map(word_scores.get, passage), reverse=True) for passage in passages
    )
    return max(
        sum(a * b for a, b in zip(scores, (0, 1, 0.25, 0.125))) for scores in ranked
    )


def licenses(text: str, patterns: dict[str, str], rules: list[tuple]) -> list[str]:
    """Detect licenses by testing each pattern on each sentence, then each rule at each position."""
    labels, detected = [], set()
    for sentence in re.split(r"(?<!\bv)[.!?]\s+|\n[^\w\n]*\n", text.lower()):
        tagged = re.sub(
            'licenses?"?:', "license identifier ", sentence.replace("licenc", "licens")
        )
        normalized = " ".join(re.findall(r"\w+", tagged))
        matches = (
            (regex.search(rf"\b(?:{patterns[name]})\b", normalized), name)
            for name in patterns
        )
        labels += [
            name for _, name in sorted((m.start(), n) for m, n in matches if m)
        ] or [None]
    for name, steps in rules:
        for start in range(len(labels)):
            positions = [i for i in range(start, len(labels)) if labels[i]][
                : len(steps)
            ]
            if tuple(labels[i] for i in positions) == steps and all(
                np.diff(positions) <= 3
            ):
                labels = [
                    "used" if i in positions else label
                    for i, label in enumerate(labels)
                ]
                detected.add(name)
    return [name for name in dict(rules) if name in detected]
