import math

from hypothesis import given, settings
from hypothesis import strategies as st

from detframe.operators import datasets as ds
from detframe.operators.annotations import with_box_geometry

coord = st.floats(min_value=-500, max_value=3000, allow_nan=False, width=32)
size = st.integers(min_value=1, max_value=5000)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(coord, coord, coord, coord, size, size), min_size=50, max_size=50))
def test_rescaling_normalized_boxes_returns_pixels(spark, rows):
    # Random boxes, including inverted and out-of-frame ones, in one frame per example.
    df = spark.createDataFrame([(f"{i}", i, "Car", *r) for i, r in enumerate(rows)],
                               "image_id string, line_no int, class_name string, x1 float, y1 float, x2 float, y2 float, "
                               "img_w bigint, img_h bigint")
    for r in ds.normalize_boxes(with_box_geometry(df)).collect():
        assert math.isclose(r.cx * r.img_w, r.center_x_pixels, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(r.cy * r.img_h, r.center_y_pixels, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(r.w * r.img_w, r.bbox_width, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(r.h * r.img_h, r.bbox_height, rel_tol=1e-12, abs_tol=1e-9)
