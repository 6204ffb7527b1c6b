"""The four report tables (locations, timeline, summary, completed) and the runs that write them.

Each table has two variants. The *static* variant is for the printed batch report and drops rows
with a null key. The *interactive* variant is for the dashboard and keeps null keys as a group.

A ``sheet`` argument that lists column names gives the workbook key: results are computed per workbook.
"""
