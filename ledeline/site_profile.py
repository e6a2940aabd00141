"""Site-specific configuration for a front page and the archive that captured it."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class SiteProfile:
    """Configuration for one site. The defaults describe the example site.

    Attributes:
        site_token: Lower-case token that identifies the site's own hosts and URLs.
        exempt_url_suffix: URLs with this suffix can be classified as long-term regardless of headline case.
        logo_file: File name of the logo image; a page that does not reference it is an error page.
        stop_hosts: Ad and archive hosts whose links appear just above the top block in the early layout.
        container_id: ID of the div that wraps the top links and splash in the recent layout.
        splash_font_size: Size attribute of the font element that holds the main headline.
        recent_layout_from: Timestamp of the first capture with the recent layout.
        min_anchors: Pages with fewer anchors than this are error pages.
        archive_prefix: Lower-case prefix of every index and capture URL.
        index_path_format: Format of a day's archive folder, using ``%Y``, ``%m``, ``%d`` and literal text.
        index_page_name: Last segment of a day's index URL.
        capture_name_format: Format of a capture URL's last segment; also supports ``%H``, ``%M`` and ``%S``.
        encoding: Character encoding of the captured pages.
        second_listing_text: Anchor text of the extra link that the index lists for each capture.
        first_day: Earliest date in the archive.
    """

    site_token: str = "frontpage"
    exempt_url_suffix: str = "sponsor"
    logo_file: str = "logo.gif"
    stop_hosts: tuple[str, ...] = ("ads.example.com", "archive.example.com")
    container_id: str = "topHeadlines"
    splash_font_size: str = "+7"
    recent_layout_from: datetime = datetime(2009, 10, 6, 5, 57, 42)
    min_anchors: int = 17
    archive_prefix: str = "http://archive.example.com/data/"
    index_path_format: str = "%Y/%m/%d"
    index_page_name: str = "index.htm?s=flag"
    capture_name_format: str = "%Y%m%d_%H%M%S.htm"
    encoding: str = "utf-8"
    second_listing_text: str = "^"
    first_day: date = date(2001, 11, 18)

    @classmethod
    def from_json(cls, text: str) -> SiteProfile:
        """Parse a profile from a JSON object. Dates and timestamps are ISO 8601; missing fields use their defaults."""
        parsers = {
            "stop_hosts": tuple,
            "recent_layout_from": datetime.fromisoformat,
            "first_day": date.fromisoformat,
        }
        fields = json.loads(text)
        return cls(
            **{
                name: parsers[name](value) if name in parsers else value
                for name, value in fields.items()
            }
        )


EXAMPLE_SITE = SiteProfile()
