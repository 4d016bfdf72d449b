"""Reports on a loaded snapshot, implemented as DataFrame transformations.

All reports compare strings exactly and do not deduplicate rows. On empty input, grouped reports
return no rows and ungrouped reports return a single row of zeros.
"""
