"""Jobs that refresh and run entire reports."""
