"""Helpers for building small, valid JPEG files for tests."""

import struct


def build_jpeg_segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def exif(
    timestamp: str, byte_order: str = "<", tag: int = 0x9003, preview: bytes = b""
) -> bytes:
    """Build an Exif segment whose sub-IFD contains a single timestamp."""
    timestamp_bytes = timestamp.encode() + b"\0"
    header = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        byte_order + "HI", 42, 8
    )
    ifd0 = struct.pack(byte_order + "HHHIII", 1, 0x8769, 4, 1, 26, 0)
    exif_ifd = struct.pack(
        byte_order + "HHHIII", 1, tag, 2, len(timestamp_bytes), 44, 0
    )
    return build_jpeg_segment(
        0xE1, b"Exif\0\0" + header + ifd0 + exif_ifd + timestamp_bytes + preview
    )


def build_camera_exif(
    byte_order: str,
    make: bytes,
    model: bytes,
    orientation: int,
    iso_speeds: list[int],
    timestamp: bytes,
) -> bytes:
    """Build an Exif segment with camera metadata. Values up to four bytes are stored inline; longer ones follow the IFDs."""
    data_area = bytearray()

    def build_entry(tag: int, field_type: int, count: int, value: bytes) -> bytes:
        value_or_offset = (
            value.ljust(4, b"\0")
            if len(value) <= 4
            else struct.pack(byte_order + "I", 92 + len(data_area))
        )
        data_area.extend(value if len(value) > 4 else b"")
        return struct.pack(byte_order + "HHI", tag, field_type, count) + value_or_offset

    def build_ifd(*entries: bytes) -> bytes:
        return (
            struct.pack(byte_order + "H", len(entries)) + b"".join(entries) + bytes(4)
        )

    text_entries = (
        build_entry(tag, 2, len(text), text)
        for tag, text in ((0x010F, make), (0x0110, model))
    )
    exif_pointer = build_entry(0x8769, 4, 1, struct.pack(byte_order + "I", 62))
    ifd0 = build_ifd(
        *text_entries,
        build_entry(0x0112, 3, 1, struct.pack(byte_order + "H", orientation)),
        exif_pointer,
    )
    iso_entry = build_entry(
        0x8827,
        3,
        len(iso_speeds),
        struct.pack(f"{byte_order}{len(iso_speeds)}H", *iso_speeds),
    )
    exif_ifd = build_ifd(iso_entry, build_entry(0x9003, 2, len(timestamp), timestamp))
    header = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        byte_order + "HI", 42, 8
    )
    return build_jpeg_segment(0xE1, b"Exif\0\0" + header + ifd0 + exif_ifd + data_area)


def jpeg(width: int, height: int, *extra_segments: bytes) -> bytes:
    """Build a solid gray baseline JPEG. Each Huffman table has a single code, so each block encodes as two zero bits."""
    num_blocks = -(-width // 8) * -(-height // 8)
    huffman_table = b"\x01" + bytes(16)
    return b"".join(
        [
            b"\xff\xd8",
            *extra_segments,
            build_jpeg_segment(0xDB, b"\0" + b"\x01" * 64),
            build_jpeg_segment(
                0xC0, struct.pack(">BHHB", 8, height, width, 1) + b"\x01\x11\0"
            ),
            build_jpeg_segment(0xC4, b"\x00" + huffman_table + b"\x10" + huffman_table),
            build_jpeg_segment(0xDA, b"\x01\x01\0\0\x3f\0"),
            bytes(-(-num_blocks // 4)),
            b"\xff\xd9",
        ]
    )
