"""A synthetic 12-row event log and its expected reports, calculated by hand."""

from datetime import date

LOG = """\
event_time,user_id,item_id,category,behavior,province,price,quantity
2024-05-01 09:00:00,u1,i1,phone,pv,P1,100.0,1
2024-05-01 09:30:00,u1,i1,phone,buy,P1,100.0,2
2024-05-01 10:00:00,u2,i2,phone,pv,P2,50.5,1
2024-05-01 10:05:00,u2,i2,phone,cart,P2,50.5,1
2024-05-02 23:59:59,u2,i2,phone,buy,P2,50.5,4
2024-05-02 00:00:00,u3,i3,book,buy,P1,20.25,1
2024-05-02 12:00:00,u3,i4,toy,fav,P3,9.99,3
2024-05-02 12:00:00,u3,i4,toy,pv,P3,9.99,3
2024-05-02 12:10:00,u4,i5,toy,buy,P3,,2
not-a-time,u9,i9,phone,buy,P1,10.0,1
2024-05-02 12:00:00,,i1,phone,pv,P1,100.0,1
2024-05-02 13:00:00,u1,i1,phone,share,P1,100.0,1
"""

REPORTS = {
    "overall": [(10, 3, 4, 4, 9, 422.25, 1.3333)],
    "daily": [
        (date(2024, 5, 1), 4, 2, 2, 1, 200.0),
        (date(2024, 5, 2), 6, 1, 4, 3, 222.25),
    ],
    "category": [
        ("phone", 2, 2, 6, 402.0, 3.0),
        ("book", 0, 1, 1, 20.25, None),
        ("toy", 1, 2, 2, 0.0, 2.0),
    ],
    "province": [("P1", 2, 1, 2, 220.25), ("P2", 1, 1, 1, 202.0), ("P3", 2, 1, 1, 0.0)],
    "hourly": [
        (0, 0, 1, 20.25),
        (9, 1, 1, 200.0),
        (10, 1, 0, 0.0),
        (12, 1, 1, 0.0),
        (13, 0, 0, 0.0),
        (23, 0, 1, 202.0),
    ],
    "top_items": [
        ("i2", "phone", 4, 202.0),
        ("i1", "phone", 2, 200.0),
        ("i3", "book", 1, 20.25),
        ("i5", "toy", 2, None),
    ],
}

# Unlike REPORTS, the business-facing spreadsheets also count the two incomplete rows.
SPREADSHEETS = {
    "整体统计": [
        "总行为数,浏览量,独立用户数,购买次数,销售件数,成交总额,购买转化率",
        "12,4,5,5,10,432.25,1.2500",
    ],
    "每日统计": [
        "日期,行为总数,浏览量,独立用户数,订单数,成交总额",
        "2024-05-01,4,2,2,1,200.00",
        "2024-05-02,7,2,4,3,222.25",
    ],
    "类目统计": [
        "商品类目,浏览量,独立用户数,销售件数,成交总额",
        "phone,3,3,7,412.00",
        "book,0,1,1,20.25",
        "toy,1,2,2,0.00",
    ],
    "省份统计": [
        "省份,独立用户数,浏览量,订单数,成交总额",
        "P1,3,2,3,230.25",
        "P2,1,1,1,202.00",
        "P3,2,1,1,0.00",
    ],
    "小时统计": [
        "小时,浏览量,订单数,成交总额",
        "0,0,1,20.25",
        "9,1,1,200.00",
        "10,1,0,0.00",
        "12,2,1,0.00",
        "13,0,0,0.00",
        "23,0,1,202.00",
    ],
    "商品销售额前十": [
        "商品编号,商品类目,销售件数,成交总额",
        "i2,phone,4,202.00",
        "i1,phone,2,200.00",
        "i3,book,1,20.25",
        "i9,phone,1,10.00",
        "i5,toy,2,0.00",
    ],
    "行为类型统计": ["行为名称,行为次数", "购买,5", "浏览,4", "加购,1", "收藏,1"],
}
