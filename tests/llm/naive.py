"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def find_repeated_strings(texts, length):
    """Yield the removed spans and remaining bytes of each text after removing repeated substrings."""
    texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def find_repeated_lines(texts, min_lines, min_words):
    """For each text in order, yield the line indices in previously seen runs that meet either length threshold."""
    seen = set()
    for text in texts:
        lines = [
            (i, line.strip(ASCII_WHITESPACE))
            for i, line in enumerate((text or "").split("\n"))
            if split_words(line)
        ]
        word_counts = [len(split_words(line)) for _, line in lines]
        removed = set()
        for start, end in combinations(range(len(lines) + 1), 2):
            run_hash = hash(tuple(line for _, line in lines[start:end]))
            if run_hash in seen and (
                end - start >= min_lines or sum(word_counts[start:end]) >= min_words
            ):
                removed.update(i for i, _ in lines[start:end])
            seen.add(run_hash)
        for (prev_index, _), (next_index, _) in pairwise(lines):
            if {prev_index, next_index} <= removed:
                removed.update(range(prev_index, next_index))
        yield sorted(removed)


def find_near_duplicates(texts, shingle_size, threshold):
    """Return each text's shingle count and the lowest text index in its connected component of near-duplicates."""
    shingle_sets = []
    for text in texts:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
            }
            - {()}
        )
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left & right and Fraction(len(left & right), len(left | right)) >= Fraction(
            str(threshold)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(len(shingles), label) for shingles, label in zip(shingle_sets, labels)]


def classify_url(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def nulls_last_key(number):
    return number is None, number or 0


def exact_copies(rows):
    """Yield (id, retained id, duplicate group size, is retained, digest) for each (id, text) row."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[sha256(*split_words(text))].append(
            (-len(text or ""), nulls_last_key(doc_id), doc_id)
        )
    for digest, members in groups.items():
        members.sort(key=lambda member: member[:2])
        for rank, (*_, doc_id) in enumerate(members):
            yield doc_id, members[0][2], len(members), rank == 0, digest


def merkle_leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and, for each input node, its left and right siblings at every level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for path, pos in zip(paths, positions):
            path.append(
                (
                    groups[pos // fanout][: pos % fanout],
                    groups[pos // fanout][pos % fanout + 1 :],
                )
            )
        nodes, positions = [sha256(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], paths


def compute_merkle_proofs(rows, transform, fanout=3):
    """Yield a Merkle proof for each (id, source, language, size, text) row.

    Each proof holds the id, leaf, subroot, root, siblings and the root recomputed from the transformed row.
    """
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (nulls_last_key(row[0]), merkle_leaf(row))
    )
    rows_by_source = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    trees = [
        build_merkle_tree([merkle_leaf(row) for row in source_rows], fanout)
        for source_rows in rows_by_source
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    for source_rows, (subroot, leaf_paths), subroot_path in zip(
        rows_by_source, trees, subroot_paths
    ):
        for row, leaf_path in zip(source_rows, leaf_paths):
            digest, siblings = merkle_leaf(transform(row)), []
            for left, right in leaf_path + subroot_path:
                digest = sha256(*left, digest, *right)
                siblings = siblings + left + right
            yield row[0], merkle_leaf(row), subroot, root, siblings, digest


def terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def ranked_documents(docs, queries, k=10, k1=8, b=75):
    """Score every query-document pair with BM25 and yield the top ``k`` hits per query. Inputs are (id, text) rows."""
    bags = [
        (doc_id, Counter(doc_terms))
        for doc_id, text in docs
        if (doc_terms := terms(text))
    ]
    n_terms = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    idf = {
        term: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    length_norms = [100 - b + b * bag.total() * len(bags) // n_terms for _, bag in bags]
    for item_id, text in queries:
        query_terms = terms(text)
        scores = [
            (
                sum(
                    idf[t] * (10**9 * bag[t] // (1000 * bag[t] + k1 * norm))
                    for t in query_terms
                    if t in bag
                ),
                doc_id,
            )
            for (doc_id, bag), norm in zip(bags, length_norms)
        ]
        ranked_hits = sorted(
            (hit for hit in scores if hit[0] > 0),
            key=lambda hit: (-hit[0], nulls_last_key(hit[1])),
        )
        for rank, (score, doc_id) in enumerate(ranked_hits[:k], 1):
            yield item_id, rank, doc_id, score


def build_fair_schedule(shares, sizes):
    """Simulate the ideal fluid schedule, then assign each slot to the released block with the earliest deadline.

    Yields each block's source, index, release time, deadline and slot, and its source's normalized share at release.
    """
    progress = [Fraction(0)] * len(shares)
    now = Fraction(0)
    boundary_times = [[0] for _ in shares]
    while active := [
        source for source, size in enumerate(sizes) if progress[source] < size
    ]:
        rates = {
            source: Fraction(shares[source], sum(shares[other] for other in active))
            for source in active
        }
        step = min(
            (len(boundary_times[source]) - progress[source]) / rates[source]
            for source in active
        )
        now += step
        for source in active:
            progress[source] += step * rates[source]
            boundary_times[source] += [now] * (
                progress[source] == len(boundary_times[source])
            )
    blocks = [
        (math.ceil(end), source, block, math.floor(start))
        for source, times in enumerate(boundary_times)
        for block, (start, end) in enumerate(pairwise(times))
    ]
    for slot in range(sum(sizes)):
        blocks.remove(selected := min(block for block in blocks if block[3] <= slot))
        deadline, source, block, release = selected
        total_active_share = sum(
            share for share, times in zip(shares, boundary_times) if times[-1] > release
        )
        yield source, block, release, deadline, slot, shares[
            source
        ] / total_active_share
