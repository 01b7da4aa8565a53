"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

import hashlib
from itertools import groupby


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(row):
    """Hash a row of (ID, source, language, length, text)."""
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof path of (left, right) siblings per level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for path, pos in zip(paths, positions, strict=True):
            group = groups[pos // fanout]
            path.append((group[: pos % fanout], group[pos % fanout + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], paths


def manifest(rows, fanout=16):
    """Yield each row with its source's subroot, the overall root and its proof path."""

    def sort_key(row):
        doc_id, source, *_ = row
        source_key = source is not None, (source or "").encode()
        return *source_key, doc_id is not None, doc_id or 0, leaf_hash(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        build_tree([leaf_hash(row) for row in group], fanout) for group in source_groups
    ]
    root, upper_paths = build_tree([subroot for subroot, _ in trees], fanout)
    for group, (subroot, paths), upper_path in zip(
        source_groups, trees, upper_paths, strict=True
    ):
        for row, path in zip(group, paths, strict=True):
            yield row, subroot, root, path + upper_path


def proofs(rows, edit_fn):
    """Yield the expected `queries.manifest_proofs` rows after `edit_fn` modifies each input row."""
    for row, subroot, root, path in manifest(rows):
        computed_root = leaf_hash(edit_fn(row))
        for left, right in path:
            computed_root = digest(*left, computed_root, *right)
        siblings_hash = digest(
            *(sibling for left, right in path for sibling in left + right)
        )
        yield row[0], leaf_hash(
            row
        ), subroot, root, siblings_hash, computed_root, computed_root == root
