"""Norm estimation, forecasting and clustering models trained on schedules and bills of quantities (BOQs)."""
