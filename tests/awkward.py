"""Generate small, randomized input tables covering edge cases that are rare or absent in the sample data.

All data is synthetic, including the malformed messages, configs and images.
"""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta

from tests.brute_force import extension
from tests.pictures import exif, jpeg
from tests.support import at, to_epoch_millis

EDGE_CASE_FOLDER_NAMES = [
    "a",
    "a b",
    "a-b",
    "a%",
    "a_b",
    "axb",
    "A",
    "é",
    "é",
    "Pictures",
    "",
    "t\tn\n",
    "😀",
    "～",
]
EDGE_CASE_FILE_NAMES = [
    *(
        "1.jpg",
        "2.JPG",
        "3.jpeg",
        "cover.jpg",
        "Cover.jpg",
        ".hidden.jpg",
        ".jpg",
        "IMG_00😀1.jpg",
        "a",
    ),
    *(
        ".galleryrc",
        "x.galleryrc",
        "README",
        "b.tar.gz",
        "dot.",
        "back\\n",
        "\\N",
        ' "q" ',
        "cr\r\nnote.txt",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    datetime(year, 7, 1, tzinfo=UTC) for year in (1902, 1969, 2019, 2023, 2024, 2400)
]
CONFIG_CONTENTS = [
    b'{"accounts": ["ann", "Ann", "ann ", "", "ann"]}',
    b'{"name": "", "accounts": []}',
    b'{"name": "Trip \xff", "description": "d", "accounts": 1, "accounts": ["bob"]}',
    b'{"accounts": ["admin", "bob"], "other": {"name": 3}}',
    b'{"name": null, "accounts": []}',
    b'{"accounts": []} x',
    None,
]
PICTURE_CONTENTS = [
    *(jpeg(40 + 8 * n, 30) for n in range(6)),
    jpeg(9, 70, exif("2021:02:03 04:05:06", ">", preview=jpeg(8, 8))),
    jpeg(1, 1, exif("0000:00:00 00:00:00")),
    jpeg(900, 2, exif("2399:12:31 23:59:59")),
    jpeg(64, 64)[:-4],
    jpeg(64, 64)[:75],
    b"",
    None,
]
START_TIME = datetime(2024, 5, 20, tzinfo=UTC)


def payload(tree_id: int, import_id: int, counts=(1, 1, 0, 0)) -> str:
    keys = ("entryCount", "newCount", "changedCount", "deletedCount")
    return json.dumps(
        {"import_id": str(import_id), "tree_id": tree_id, **dict(zip(keys, counts))}
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    dice = random.Random(seed)
    tables: dict[str, list[tuple]] = {}
    _add_import_ledger(dice, tables)
    _add_catalog(dice, tables)
    _add_listings(dice, tables)
    _add_messages(dice, tables)
    _add_galleries(dice, tables)
    _add_retired_tree(tables)
    _add_backups(dice, tables)
    return tables


def _folder(dice: random.Random) -> str:
    return "/".join(
        [
            dice.choice(["", "", "/r", "/r", "rel"]),
            *dice.choices(EDGE_CASE_FOLDER_NAMES, k=dice.randrange(3)),
        ]
    )


def _path(dice: random.Random) -> str:
    return (
        dice.choice(EDGE_CASE_FILE_NAMES)
        if dice.random() < 0.03
        else f"{_folder(dice)}/{dice.choice(EDGE_CASE_FILE_NAMES)}"
    )


def _random_timestamp(dice: random.Random) -> datetime:
    day = dice.choice(EDGE_CASE_TIMESTAMPS)
    return day + timedelta(
        hours=dice.choice([0, 0, 6, 12, 700]),
        microseconds=dice.choice([0, 0, -1, 1500]),
    )


def _finished_import_ids(tables: dict, tree_id: int) -> list[int]:
    return [row[0] for row in tables["imports"] if row[1] == tree_id and not row[3]] + [
        999
    ]


def _add_import_ledger(dice: random.Random, tables: dict) -> None:
    tables["imports"] = []
    for import_id in range(1, 120):
        tree_id, waiting = (
            dice.choice([1, 1, 1, 1, 2, 5, -3, 2**40, 10]),
            import_id > 90,
        )
        started_at = START_TIME + timedelta(hours=import_id * 7)
        finished_at = (
            None
            if waiting or dice.random() < 0.25
            else started_at + timedelta(microseconds=dice.randrange(10**7))
        )
        counts = [
            None if waiting or dice.random() < 0.03 else dice.randrange(4)
            for _ in range(4)
        ]
        root = dice.choice(["/r", "/r//", "/", "rel"])
        tables["imports"].append(
            (import_id, tree_id, root, waiting, started_at, finished_at, *counts)
        )


def _add_catalog(dice: random.Random, tables: dict) -> None:
    entries, tombstones = {}, {}
    for tree_id, num_paths in {1: 260, 2: 60, 5: 60, -3: 40, 2**40: 30, 7: 30}.items():
        import_ids = _finished_import_ids(tables, tree_id)
        type_by_path = {
            _path(dice): dice.choice(["file"] * 9 + ["link", "other", "directory"])
            for _ in range(num_paths)
        }
        type_by_path |= {_folder(dice): "directory" for _ in range(num_paths // 2)}
        for path, entry_type in type_by_path.items():
            ext1 = None if dice.random() < 0.04 else extension(path)
            size_in_bytes = dice.choice(
                [0, 4095, 4096, 2**20, 2**41, dice.randrange(10**6)]
            )
            entries[tree_id, path] = (
                ext1,
                entry_type,
                size_in_bytes,
                _random_timestamp(dice),
                *sorted(dice.choices(import_ids, k=2)),
            )
        for copy_index in range(4):
            for name in dice.sample("abcdefgh", dice.choice([5, 6, 7, 8, 8])):
                entries[tree_id, f"/copies/{copy_index}/in/{name}"] = (
                    name,
                    "file",
                    7,
                    EDGE_CASE_TIMESTAMPS[2],
                    import_ids[0],
                    import_ids[0],
                )
        for _ in range(num_paths):
            path = dice.choice([_path, _path, _folder])(dice)
            removed_at = dice.choice(import_ids[:: max(1, len(import_ids) // 4)])
            tombstones[tree_id, path, removed_at] = dice.choice(
                [extension(path)] * 9 + [None]
            )
    tables["catalog_entries"] = [(*key, *values) for key, values in entries.items()]
    tables["tombstones"] = [
        (*file_key, ext1, removed_at)
        for (*file_key, removed_at), ext1 in tombstones.items()
    ]


def _add_listings(dice: random.Random, tables: dict) -> None:
    snapshots: dict[int, dict] = {}
    for tree_id, path, _, entry_type, size, mtime, _, _ in tables["catalog_entries"]:
        snapshots.setdefault(tree_id, {})[path] = (
            entry_type,
            size,
            to_epoch_millis(mtime),
        )
    tables["listings"] = []
    for import_id, tree_id, _, waiting, *_ in tables["imports"]:
        if not waiting or dice.random() < 0.08:
            continue
        snapshot = snapshots.setdefault(tree_id, {})
        for path in dice.sample(sorted(snapshot), len(snapshot) // 3):
            entry_type, size, mtime_ms = snapshot.pop(path)
            mutations = [
                (path, entry_type, size + 1, mtime_ms),
                (path, "link", size, mtime_ms - 1),
                (_path(dice), entry_type, size, mtime_ms),
            ]
            path, *values = dice.choice(mutations)
            snapshot[path] = tuple(values)
        snapshot |= {
            _path(dice): (
                "file",
                dice.randrange(10**6),
                to_epoch_millis(_random_timestamp(dice)),
            )
            for _ in range(8)
        }
        moved_prefix = f"/copies/{dice.randrange(4)}/"
        snapshots[tree_id] = snapshot = {
            path.replace(moved_prefix, f"/moved/{import_id}/"): values
            for path, values in snapshot.items()
        }
        rows = [(path, *values, None) for path, values in snapshot.items()]
        rows += [
            (
                dice.choice([None, _folder(dice), _folder(dice)]),
                None,
                None,
                None,
                "EACCES",
            )
        ] * dice.randrange(3)
        if dice.random() < 0.2:
            rows.append(
                dice.choice(
                    [
                        rows[0],
                        (None, "file", 1, 1),
                        ("/x", "File", None, 1),
                        ("/x", None, 1, None),
                    ]
                )
            )
        tables["listings"] += [(tree_id, import_id, *row) for row in rows]
    tables["listings"] += [
        (77, 100, "/wrong/tree", "file", 1, 1),
        (1, 3, "/not/waiting", "file", 1, 1),
    ]


def _add_messages(dice: random.Random, tables: dict) -> None:
    messages, tables["outbox"] = [], []
    for import_id, tree_id, _, _, _, finished_at, *_ in tables["imports"]:
        if finished_at and import_id > 10:
            for _ in range(dice.choice([0, 1, 1, 1, 3])):
                lag = timedelta(
                    microseconds=dice.choice(
                        [-1, 0, 1999, 3600 * 10**6, 3600 * 10**6 + 1, 10**11]
                    )
                )
                arrival_order = import_id + dice.randrange(9)
                messages.append(
                    (
                        arrival_order,
                        payload(tree_id, import_id, dice.choices(range(9), k=4)),
                        finished_at + lag,
                    )
                )
            if dice.random() < 0.2:
                tables["outbox"].append(
                    (
                        f"{import_id}_done",
                        "ImportFinished",
                        payload(tree_id, import_id),
                        finished_at,
                    )
                )
    tables["outbox"].append(("other", "SomethingElse", "[1]", START_TIME))
    valid_json = payload(1, 1)
    for text in [
        "",
        "null",
        valid_json + " x",
        valid_json[:-1] + ",}",
        valid_json.replace('"1"', "1"),
        valid_json[:-1] + ', "tree_id": 2.0}',
    ]:
        messages.append((70, text, at(-1)))
    tables["stream_messages"] = [
        (3 * index, text, timestamp)
        for index, (_, text, timestamp) in enumerate(sorted(messages))
    ]


def _add_galleries(dice: random.Random, tables: dict) -> None:
    tables |= {"file_contents": [], "images": []}
    for tree_id, path, *rest in [*tables["catalog_entries"], *tables["tombstones"]]:
        if any(row[:2] == (tree_id, path) for row in tables["file_contents"]):
            continue
        if extension(path) == ".galleryrc":
            tables["file_contents"].append(
                (tree_id, path, dice.choice(CONFIG_CONTENTS))
            )
        elif extension(path) in (".jpg", ".jpeg"):
            content = dice.choice(
                [dice.choice(PICTURE_CONTENTS), jpeg(8, 8 + dice.randrange(900))]
            )
            tables["file_contents"].append((tree_id, path, content))
            if dice.random() < 0.6:
                digest = hashlib.sha256(
                    dice.choice([content] * 4 + [PICTURE_CONTENTS[0]]) or b""
                ).digest()
                size = dice.choice(
                    [(0, 5), (80, 50), (10000, 10), (3, 200), (2**31 - 1, 2**30)]
                )
                version = dice.choice([rest[-1], rest[-1], 1])
                tables["images"].append(
                    (
                        len(tables["images"]),
                        tree_id,
                        path,
                        version,
                        digest,
                        *size,
                        _random_timestamp(dice),
                    )
                )

    roots = {_folder(dice): dice.choice([1, 1, 2, 5, 7]) for _ in range(60)} | {
        "/r": 1,
        "/": 1,
    }
    tables["galleries"] = [
        (n, tree_id, root, f"g{n}", "old", START_TIME)
        for n, (root, tree_id) in enumerate(roots.items())
    ]
    # The highest gallery id and image id below are dangling references and must never be assigned to new rows.
    gallery_ids = range(len(roots) + 1)
    accounts = ["admin", "ann", "Ann", ""]
    tables["gallery_access"] = [
        (n, name)
        for n in gallery_ids
        for name in accounts
        if n == gallery_ids[-1] or dice.random() < 0.5
    ]
    tables["gallery_access"] += tables["gallery_access"][::7]
    tables["gallery_items"] = [(gallery_ids[-1], 1, 0)]
    for gallery_id, tree_id, root, *_ in tables["galleries"]:
        images_under_root = [
            row
            for row in tables["images"]
            if row[1] == tree_id and row[2].startswith(root + "/")
        ]
        image_ids = [
            row[0]
            for row in sorted(
                images_under_root, key=lambda row: (row[7], dice.random())
            )
        ]
        random_image_id = dice.randrange(len(tables["images"]))
        ids_with_extras = [*image_ids, len(tables["images"]), random_image_id]
        image_ids = dice.choice(
            [image_ids, image_ids, image_ids[::-1], image_ids[1:], ids_with_extras]
        )
        stride = dice.choice([1, 1, 1, 2])
        tables["gallery_items"] += [
            (gallery_id, stride * seq, image_id)
            for seq, image_id in enumerate(image_ids, 1)
        ]
    digests = sorted({row[4] for row in tables["images"]} | {bytes(32)})
    tables["thumbnails"] = [
        (digest, variant, f"/thumbs/{digest.hex()}-{variant}", 1, 1)
        for digest in digests
        for variant in (0, 1)
        if dice.random() < 0.6
    ]


def _add_retired_tree(tables: dict) -> None:
    """Add a retired tree with two images: one unique but also in another tree's gallery, one duplicated elsewhere."""
    unique_digest = hashlib.sha256(b"retired").digest()
    shared_digest = tables["thumbnails"][-1][0]
    tables["imports"].append((-1, 8, "/old", False, START_TIME))
    tables["images"] += [
        (-1, 8, "/old/1.jpg", -1, unique_digest, 1, 1, START_TIME),
        (-2, 8, "/old/2.jpg", -1, shared_digest, 1, 1, START_TIME),
    ]
    tables["galleries"].append((-1, 8, "/old", "old", None, START_TIME))
    tables["gallery_access"].append((-1, "ann"))
    tables["gallery_items"] += [(-1, 1, -1), (-1, 2, -2), (0, 9999, -1)]
    tables["thumbnails"].append((unique_digest, 0, "/thumbs/retired", 1, 1))


def _add_backups(dice: random.Random, tables: dict) -> None:
    tables["restored_entries"] = []
    corrupt_values = {
        1: [None],
        2: [None, "é", "😀"],
        3: [None, "File", "link"],
        4: [None, 0],
        5: [None, START_TIME],
        7: [None, 1],
    }
    for entry in dice.choices(tables["catalog_entries"], k=1500):
        col_index = dice.choice(list(corrupt_values))
        corrupt_entry = (
            *entry[:col_index],
            dice.choice(corrupt_values[col_index]),
            *entry[col_index + 1 :],
        )
        tables["restored_entries"].append(dice.choice([entry, corrupt_entry]))
