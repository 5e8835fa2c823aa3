"""End-to-end jobs that build a warehouse from a landing folder and publish its reports.

The `food`, `retail`, `incremental`, `mart`, `star` and `normalized` modules share the same interface:

    LOADS        feed-to-table mappings, with policies for invalid and duplicate files
    VIEWS        the reports exposed as views
    run          rebuilds the warehouse or, with `refresh=True`, incrementally loads only new files
    open_model   opens the stored tables as a model for custom reports
"""
