"""Row-by-row Python reference implementations for expected results that cannot be expressed in SQL."""

import hashlib
import json
import re
from collections import defaultdict, namedtuple
from datetime import UTC, datetime
from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support import INPUT_TABLES, at, to_epoch_millis, arrow_to_rows

ENTRY_TYPES = ("file", "directory", "link", "other")
PICTURE_EXTENSIONS = (".jpg", ".jpeg")
THUMBNAIL_SIZES = {0: (160, 100), 1: (1280, 800)}

Item = namedtuple(
    "Item", "root_path seq name tree_id path ver sha256 w h taken_at action"
)


def load_input_tables(folder: str) -> SimpleNamespace:
    """Load each input table as a list of rows with named fields."""
    tables = {
        name: pq.read_table(Path(folder, f"{name}.parquet")) for name in INPUT_TABLES
    }
    return SimpleNamespace(
        **{
            name: [
                SimpleNamespace(**dict(zip(table.column_names, row)))
                for row in arrow_to_rows(table)
            ]
            for name, table in tables.items()
        }
    )


def extension(path: str) -> str:
    name = path.split("/")[-1]
    return name[max(name.rfind("."), 0) :].lower()


def dirname(path: str) -> str:
    return (path.rpartition("/")[0] or "/") if "/" in path else "."


def parse_strict_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant, parse_float=Fraction)


def decode_message(text: str) -> tuple:
    """Parse a message payload and return the status, import id, tree id and four counts."""
    try:
        message = parse_strict_json(text)
    except ValueError:
        return ("not_json", *[None] * 6)
    message = message if isinstance(message, dict) else {}
    raw_import_id = message.get("import_id")
    numbers = [
        (
            int(raw_import_id)
            if isinstance(raw_import_id, str) and re.fullmatch("[0-9]+", raw_import_id)
            else None
        )
    ]
    numbers += [
        message.get(key)
        for key in ("tree_id", "entryCount", "newCount", "changedCount", "deletedCount")
    ]
    if all(
        type(n) in (int, Fraction) and n == int(n) and -(2**63) <= n < 2**63
        for n in numbers
    ):
        return ("ok", *map(int, numbers))
    return ("bad_fields", *[None] * 6)


def get_published_imports(payloads) -> set[tuple[int, int]]:
    return {
        (tree_id, import_id)
        for status, import_id, tree_id, *_ in map(decode_message, payloads)
        if status == "ok"
    }


def parse_config(path: str, content: bytes | None) -> tuple:
    """Parse a gallery config and return the status, name, description and set of accounts."""
    if content is None:
        return "missing", None, None, None
    try:
        config = parse_strict_json(content.decode(errors="replace"))
    except ValueError:
        return "not_json", None, None, None
    if isinstance(config, dict) and isinstance(config.get("accounts"), list):
        name = config.get("name", dirname(path).split("/")[-1])
        if all(
            isinstance(text, str)
            for text in [*config["accounts"], name, config.get("description", "")]
        ):
            return "ok", name, config.get("description"), set(config["accounts"])
    return "bad_fields", None, None, None


def _parse_capture_time(tiff: bytes) -> datetime | None:
    """Read EXIF DateTimeOriginal by scanning for its IFD entry instead of traversing the IFDs."""
    byte_order, entry_prefix = (
        ("little", b"\x03\x90\x02\x00")
        if tiff.startswith(b"II")
        else ("big", b"\x90\x03\x00\x02")
    )
    entry_pos = tiff.find(entry_prefix)
    offset = int.from_bytes(tiff[entry_pos + 8 : entry_pos + 12], byte_order)
    try:
        return (
            datetime.strptime(tiff[offset : offset + 19].decode(), "%Y:%m:%d %H:%M:%S")
            if entry_pos > 0
            else None
        )
    except ValueError:
        return None


def inspect_picture(content: bytes | None, mtime: datetime | None) -> tuple:
    """Return a JPEG's status, SHA-256 digest, width, height and capture time (falling back to `mtime`)."""
    if content is None:
        return "missing", None, None, None, None
    remaining = content[2:] if content.startswith(b"\xff\xd8") else b""
    taken_at = None
    while remaining[:1] == b"\xff" and 4 <= (
        segment_size := int.from_bytes(remaining[2:4]) + 2
    ) <= len(remaining):
        if remaining[4:10] == b"Exif\0\0":
            taken_at = _parse_capture_time(remaining[10:segment_size])
        if remaining[1] in (0xC0, 0xC1, 0xC2):
            w = int.from_bytes(remaining[7:9])
            h = int.from_bytes(remaining[5:7])
            return (
                "ok",
                hashlib.sha256(content).hexdigest(),
                w,
                h,
                taken_at.replace(tzinfo=UTC) if taken_at else mtime,
            )
        remaining = remaining[segment_size:]
    return "corrupt", None, None, None, None


def fit(w: int, h: int, box_w: int, box_h: int) -> tuple[int, int]:
    scale = min(Fraction(box_w, w), Fraction(box_h, h))
    return max(1, int(w * scale + Fraction(1, 2))), max(
        1, int(h * scale + Fraction(1, 2))
    )


class System:
    """In-memory reference model of the catalog and galleries, updated one import and one file at a time."""

    def __init__(self, folder: str):
        self.given = inputs = load_input_tables(folder)
        self.entries = {(row.tree_id, row.path): row for row in inputs.catalog_entries}
        self.tombstones = list(inputs.tombstones)
        self.contents = {
            (row.tree_id, row.path): row.content for row in inputs.file_contents
        }
        self.events = get_published_imports(
            row.payload for row in inputs.stream_messages
        )
        self.images = {
            (i.tree_id, i.path): (i.ver, i.sha256.hex(), i.w, i.h, i.taken_at, "kept")
            for i in inputs.images
        }
        self.galleries = {
            g.root_path: (g.tree_id, g.name, g.description, "kept")
            for g in inputs.galleries
        }
        gallery_roots = {row.gallery_id: row.root_path for row in inputs.galleries}
        image_keys = {row.image_id: (row.tree_id, row.path) for row in inputs.images}
        self.access = defaultdict(set)
        self.items = defaultdict(dict)
        for row in inputs.gallery_access:
            self.access[gallery_roots.get(row.gallery_id, row.gallery_id)].add(
                row.account
            )
        for row in inputs.gallery_items:
            self.items[gallery_roots.get(row.gallery_id, row.gallery_id)][row.seq] = (
                image_keys.get(row.image_id)
            )

    def accepted_listings(self) -> list[tuple[int, int, list[tuple]]]:
        """Return sorted (tree id, import id, listing rows) tuples for waiting imports that pass validation."""
        listings = {
            (row.tree_id, row.import_id): []
            for row in self.given.imports
            if row.waiting
        }
        for row in self.given.listings:
            if row.error is None:
                listings.get((row.tree_id, row.import_id), []).append(
                    (row.path, row.type, row.bytes, row.mtime_ms)
                )
        return [
            (*key, rows)
            for key, rows in sorted(listings.items())
            if len(
                {row[0] for row in rows if None not in row and row[1] in ENTRY_TYPES}
            )
            == len(rows)
        ]

    def import_waiting(self) -> "System":
        for accepted in self.accepted_listings():
            self.apply(*accepted)
        self.events |= get_published_imports(row.payload for row in self.given.outbox)
        return self

    def apply(self, tree_id: int, import_id: int, listing: list[tuple]) -> None:
        paths = {row[0] for row in listing}
        for key in [
            key for key in self.entries if key[0] == tree_id and key[1] not in paths
        ]:
            self.tombstones.append(
                SimpleNamespace(**vars(self.entries.pop(key)), removed_at=import_id)
            )
            self.events.add((tree_id, import_id))
        for path, entry_type, size, mtime_ms in listing:
            new_entry = SimpleNamespace(
                tree_id=tree_id,
                path=path,
                ext1=extension(path),
                type=entry_type,
                mtime=None,
            )
            entry = self.entries.setdefault((tree_id, path), new_entry)
            if entry.mtime is None or to_epoch_millis(entry.mtime) != mtime_ms:
                entry.bytes, entry.mtime, entry.last_change_at = (
                    size,
                    at(mtime_ms),
                    import_id,
                )
                self.events.add((tree_id, import_id))

    def rebuild(self) -> "System":
        self.images, self.galleries, self.access, self.items = (
            {},
            {},
            defaultdict(set),
            defaultdict(dict),
        )
        self.events = {
            (entry.tree_id, entry.last_change_at) for entry in self.entries.values()
        }
        return self.refresh()

    def refresh(self) -> "System":
        changed_entries = [
            entry
            for entry in self.entries.values()
            if (entry.tree_id, entry.last_change_at) in self.events
        ]
        changed_image_keys = set()
        existing_roots = set(self.galleries)
        for entry in sorted(
            changed_entries,
            key=lambda entry: (entry.last_change_at, entry.path, entry.tree_id),
        ):
            key, root = (entry.tree_id, entry.path), dirname(entry.path)
            if entry.type == "file" and entry.ext1 in PICTURE_EXTENSIONS:
                status, *metadata = inspect_picture(self.contents.get(key), entry.mtime)
                if status == "ok":
                    self.images[key] = (
                        entry.last_change_at,
                        *metadata,
                        "updated" if key in self.images else "inserted",
                    )
                    changed_image_keys.add(key)
            elif entry.ext1 == ".galleryrc":
                status, name, description, accounts = parse_config(
                    entry.path, self.contents.get(key)
                )
                if status == "ok":
                    action = "updated" if root in existing_roots else "inserted"
                    self.galleries[root] = (entry.tree_id, name, description, action)
                    self.access[root] = accounts
        for tombstone in self.tombstones:
            key = (tombstone.tree_id, tombstone.path)
            is_recreated = key in self.entries and self.entries[key].type == "file"
            if (
                tombstone.ext1 in PICTURE_EXTENSIONS
                and (tombstone.tree_id, tombstone.removed_at) in self.events
                and not is_recreated
            ):
                if self.images.pop(key, None):
                    changed_image_keys.add(key)
        for root, (tree_id, _, _, action) in self.galleries.items():
            if action != "kept" or _list_files_under(changed_image_keys, tree_id, root):
                image_keys = sorted(
                    _list_files_under(self.images, tree_id, root),
                    key=lambda key: (self.images[key][4], key[1]),
                )
                self.items[root] = dict(enumerate(image_keys, 1))
        return self

    def shown(self) -> list[Item]:
        """Return the gallery items whose gallery and image both exist."""
        return [
            Item(root, seq, gallery[1], *key, *image)
            for root, gallery in self.galleries.items()
            for seq, key in sorted(self.items[root].items())
            if (image := self.images.get(key))
        ]

    def thumbnails(self) -> list[tuple]:
        """Return the source digest, variant, status, file name and dimensions of each missing thumbnail."""
        source_sizes = defaultdict(list)
        for key in {
            key
            for items in self.items.values()
            for key in items.values()
            if key in self.images
        }:
            digest, content = self.images[key][1], self.contents.get(key)
            _, actual_digest, w, h, _ = inspect_picture(content, None)
            source_sizes[digest] += (
                [(w, h)]
                if actual_digest == digest and content.endswith(b"\xff\xd9")
                else []
            )
        existing_thumbnails = {
            (row.orig_sha256.hex(), row.variant) for row in self.given.thumbnails
        }
        return [
            (
                (
                    digest,
                    variant,
                    "rendered",
                    f"{digest}-v{variant}-{box[0]}x{box[1]}.jpg",
                    *fit(*sizes[0], *box),
                )
                if sizes
                else (digest, variant, "failed", None, None, None)
            )
            for digest, sizes in source_sizes.items()
            for variant, box in THUMBNAIL_SIZES.items()
            if (digest, variant) not in existing_thumbnails
        ]


def _list_files_under(file_keys, tree_id: int, root: str) -> list[tuple[int, str]]:
    return [
        key for key in file_keys if key[0] == tree_id and key[1].startswith(root + "/")
    ]


def fingerprints(entries: list[SimpleNamespace]) -> list[tuple]:
    """Hash every directory recursively and return its tree id, path, Merkle digest and height."""
    rows = {(entry.tree_id, entry.path): entry for entry in entries}
    folders = {key for key, entry in rows.items() if entry.type == "directory"}
    folders |= {
        (tree_id, path[:end])
        for tree_id, path in rows
        for end in range(1, len(path))
        if path[end] == "/"
    }
    children = defaultdict(list)
    for tree_id, path in sorted(folders | set(rows)):
        if "/" in path:
            children[tree_id, path.rpartition("/")[0]].append((tree_id, path))

    def hash_subtree(key: tuple) -> tuple[str, int]:
        if key in folders:
            child_fingerprints = [
                (child[1].rpartition("/")[2], *hash_subtree(child))
                for child in children[key]
            ]
            text = "".join(f"{name}/{digest}" for name, digest, _ in child_fingerprints)
            height = max(
                [0, *(child_height + 1 for *_, child_height in child_fingerprints)]
            )
        else:
            text = (
                f"{rows[key].type}:{rows[key].bytes}:{to_epoch_millis(rows[key].mtime)}"
            )
            height = 0
        return hashlib.sha256(text.encode()).hexdigest(), height

    return [(*key, *hash_subtree(key)) for key in folders]
