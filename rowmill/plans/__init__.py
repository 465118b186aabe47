"""Planning ahead of execution: payload layouts, column types and result reuse."""
