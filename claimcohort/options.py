"""Switches that correct known quirks of the study; all are off by default.

With every switch off the study computes exactly what the original analysis
computes, quirks included. Each switch fixes one of them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class StudyOptions:
    """Behavior switches of one study run.

    link_all_feeds:      one cohort from all three feeds pulls history from all
                         three (by default the normalized feed stands apart).
    trim_all_keys:       trim both key parts in every feed (by default the header
                         feed keeps padding and the normalized token is untrimmed).
    normalize_all_codes: trim, upper-case and undot every code before matching,
                         tagging and storing.
    drop_null_text:      normalized-feed codes reading 'NULL' count as missing.
    parse_each_date:     parse each normalized date candidate on its own and take
                         the first valid one (by default the first present text
                         is chosen, then parsed).
    aml_prefix:          the broad ``aml_any`` flag covers every group whose
                         label starts with 'AML' (by default it equals 'AML').
    tag_diagnoses_only:  procedure events never receive a group.
    washout_months:      calendar months required between the first claim and
                         the index AML event.
    """

    link_all_feeds: bool = False
    trim_all_keys: bool = False
    normalize_all_codes: bool = False
    drop_null_text: bool = False
    parse_each_date: bool = False
    aml_prefix: bool = False
    tag_diagnoses_only: bool = False
    washout_months: int = 1

    def but(self, **changes) -> StudyOptions:
        return replace(self, **changes)


DEFAULT = StudyOptions()

ALL_FIXES = StudyOptions(
    link_all_feeds=True,
    trim_all_keys=True,
    normalize_all_codes=True,
    drop_null_text=True,
    parse_each_date=True,
    aml_prefix=True,
    tag_diagnoses_only=True,
)
