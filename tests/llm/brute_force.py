"""Brute-force reference implementations of the operators, over a dict of document ID to text."""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

_WHITESPACE_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_NORMALIZED_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return _WHITESPACE_WORD_PATTERN.findall(text or "")


def extract_normalized_words(text: str | None) -> list[str]:
    return _NORMALIZED_WORD_PATTERN.findall(lowercase_ascii(text))


def _sliding_windows(items, window_size: int) -> list[tuple]:
    return [
        tuple(items[start : start + window_size])
        for start in range(len(items) - window_size + 1)
    ]


def _build_coverage_mask(size: int, starts, window_size: int) -> list[bool]:
    mask = [False] * size
    for start in starts:
        mask[start : start + window_size] = [True] * window_size
    return mask


def deduplicate_bytes(docs: dict, length: int) -> dict:
    """Return (byte count, removed byte count, removed span count, retained bytes) per document."""
    seen, results = set(), {}
    for doc_id in sorted(docs):
        data, duplicate_starts = (docs[doc_id] or "").encode(), []
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_starts.append(start)
            seen.add(window)
        mask = _build_coverage_mask(len(data), duplicate_starts, length)
        n_spans = sum(masked for masked, _ in itertools.groupby(mask))
        retained_bytes = bytes(byte for byte, masked in zip(data, mask) if not masked)
        results[doc_id] = (len(data), sum(mask), n_spans, retained_bytes)
    return results


def deduplicate_passages(docs: dict, ngram_size: int) -> dict:
    """Return (word count, removed word count, retained text) per document."""
    words_by_doc = {doc_id: split_on_whitespace(text) for doc_id, text in docs.items()}
    counts = Counter(
        ngram
        for words in words_by_doc.values()
        for ngram in _sliding_windows(words, ngram_size)
    )
    results = {}
    for doc_id, words in words_by_doc.items():
        duplicate_starts = [
            i
            for i, ngram in enumerate(_sliding_windows(words, ngram_size))
            if counts[ngram] > 1
        ]
        mask = _build_coverage_mask(len(words), duplicate_starts, ngram_size)
        results[doc_id] = (
            len(words),
            sum(mask),
            " ".join(w for w, m in zip(words, mask) if not m),
        )
    return results


def cluster_near_duplicates(docs: dict, shingle_size: int, percent: int) -> dict:
    """Return (shingle count, smallest ID in its connected component) per document."""
    shingles = {}
    for doc_id, text in docs.items():
        words = split_on_whitespace(lowercase_ascii(text))
        shingles[doc_id] = (
            set(_sliding_windows(words, min(shingle_size, len(words))))
            if words
            else set()
        )
    clusters = {doc_id: doc_id for doc_id in docs}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        if clusters[left_id] == clusters[right_id] or 100 * min(
            len(left), len(right)
        ) < percent * len(left):
            continue
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            low, high = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                doc_id: low if cluster == high else cluster
                for doc_id, cluster in clusters.items()
            }
    return {doc_id: (len(shingles[doc_id]), clusters[doc_id]) for doc_id in docs}


def contamination(docs: dict, benchmark_items: list[tuple], ngram_size: int) -> dict:
    """Return (word count, contaminated word count, matched benchmark item IDs) per document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := extract_normalized_words(text):
            for ngram in _sliding_windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = {}
    for doc_id, text in docs.items():
        words = extract_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(_sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results


def deduplicate_lines(
    docs: dict, min_chars: int, min_documents: int, select_survivor=max
) -> dict:
    """Return (line count, removed line count, retained text) per document."""

    def normalize_line(line: str) -> str:
        return lowercase_ascii(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in docs.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    survivor_ids = {
        key: select_survivor(doc_ids)
        for key, doc_ids in doc_ids_by_line.items()
        if len(key) >= min_chars and len(doc_ids) >= min_documents
    }
    results = {}
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line
            for line in lines
            if survivor_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        results[doc_id] = (
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return results


def compute_unigram_scores(docs: dict, train_docs: dict) -> dict:
    """Return (token count, in-vocabulary count, add-one smoothed log10 probability) per document."""

    def tokenize(text: str | None) -> list[str | None]:
        return [*split_on_whitespace(lowercase_ascii(text)), None]

    counts = Counter(token for text in train_docs.values() for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    return {
        doc_id: (
            len(tokens := tokenize(text)),
            sum(token in counts for token in tokens),
            math.fsum(math.log10((counts[token] + 1) / total) for token in tokens),
        )
        for doc_id, text in docs.items()
    }


def compute_bm25_top_k(
    docs: dict, queries: dict, k: int, k1: float = 1.2, b: float = 0.75
) -> dict:
    """Return the top-k BM25 matches as a mapping of (query ID, rank) to (document ID, score)."""
    term_freqs = {
        doc_id: Counter(extract_normalized_words(text)) for doc_id, text in docs.items()
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs.values()) / max(len(docs), 1)
    results = {}
    for query_id, text in queries.items():
        query_terms, scores = set(extract_normalized_words(text)), {}
        for doc_id, tf in term_freqs.items():
            if matched_terms := query_terms & tf.keys():
                length_norm = k1 * (1 - b + b * tf.total() / avg_doc_length)
                scores[doc_id] = math.fsum(
                    math.log1p(
                        (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
                    )
                    * (tf[term] * (k1 + 1) / (tf[term] + length_norm))
                    for term in matched_terms
                )
        top_doc_ids = sorted(
            scores, key=lambda doc_id: (-round(scores[doc_id], 10), doc_id)
        )[:k]
        results |= {
            (query_id, rank): (d, scores[d]) for rank, d in enumerate(top_doc_ids, 1)
        }
    return results


def audit_sources(
    rows: list[tuple], min_documents: int, smoothing: int, top_k: int
) -> list[tuple]:
    """Build the divergence report from (language, source, text) rows using dense term frequencies."""
    docs_by_lang = defaultdict(lambda: defaultdict(list))
    report = []
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercase_ascii(text))
        docs_by_lang[lang or ""][source or ""].append(terms)

    def compute_scaled_frequencies(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + smoothing for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab}

    for lang, sources in docs_by_lang.items():
        doc_freqs = Counter(
            t for docs in sources.values() for terms in docs for t in set(terms)
        )
        vocab = [term for term, n in doc_freqs.items() if n >= min_documents]
        counts = {
            name: Counter(itertools.chain(*docs)) for name, docs in sources.items()
        }
        source_freqs = {
            name: compute_scaled_frequencies(counts[name], vocab) for name in sources
        }
        lang_freqs = compute_scaled_frequencies(sum(counts.values(), Counter()), vocab)
        for name, p in source_freqs.items():
            distances = {
                s: sum(abs(p[t] - q[t]) for t in vocab)
                for s, q in source_freqs.items()
                if s != name
            }
            terms = {
                t: p[t] - lang_freqs[t]
                for t in vocab
                if counts[name][t] and p[t] > lang_freqs[t]
            }
            for section, values, limit in (
                ("pair", distances, None),
                ("term", terms, top_k),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                report += [
                    (lang, name, section, *item, rank)
                    for rank, item in enumerate(ranked[:limit], 1)
                ]
    return sorted(report)


def apply_fill_in_middle(
    doc_id: int, text: str | None, unit: str, seed: int, rates: tuple[int, int]
) -> tuple:
    """Return (unit count, FIM format, prefix length, middle length, output text) for a document."""
    text = text or ""
    units = re.findall(unit, text, re.DOTALL)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or hash_values[2] % 100 >= rates[0]
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if hash_values[3] % 100 < rates[1]:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )
