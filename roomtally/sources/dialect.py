"""CSV dialect settings for input files."""

import codecs
from dataclasses import dataclass

BYTE_ORDER_MARK = codecs.BOM_UTF8


@dataclass(frozen=True)
class CsvDialect:
    """The delimiter and encoding of input CSV files.

    All other settings are fixed. The first record is the header, and records end in LF or CRLF.
    Double-quoted fields may contain delimiters, line breaks and doubled quotes. Backslash is not
    an escape character.
    """

    delimiter: str = ","
    encoding: str = "utf-8"

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or not self.delimiter.isascii()
            or self.delimiter in '"\r\n'
        ):
            raise ValueError(f"Not a usable delimiter: {self.delimiter!r}")
        codecs.lookup(self.encoding)

    @property
    def is_splittable(self) -> bool:
        """Whether the encoding is ASCII-compatible, so records can be split without decoding."""
        codec_name = codecs.lookup(self.encoding).name
        return codec_name.startswith(("utf-8", "ascii", "iso8859-", "cp125"))
