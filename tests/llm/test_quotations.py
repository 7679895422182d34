from arrivalcep.llm.quotations import reply_threads


def test_quotations_lead_to_the_messages_they_come_from(spark):
    # A made-up exchange: turn 3 answers turn 0, turn 2 answers turn 1.
    rows = [
        (1, 0, "user", "Where is the report?\nI need it."), (1, 1, "user", "Is lunch ready?"),
        (1, 2, "assistant", "> is  LUNCH ready\nSoon."), (1, 3, "assistant", "> Where is the report?\n> > older\nOn your desk."),
        (1, 4, "user", "> On your desk.\n>> Where is the report?\nThanks."), (1, 5, "user", None), (2, 0, "user", "> no source\nHm."),
    ]
    found = reply_threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    got = {(r.conv_id, r.turn): (r.thread, r.position, r.reply_to, r.text) for r in found}
    assert got == {
        (1, 0): (0, 1, None, "Where is the report?\nI need it."), (1, 1): (1, 1, None, "Is lunch ready?"), (1, 2): (1, 2, 1, "Soon."),
        (1, 3): (0, 2, 0, "On your desk."), (1, 4): (0, 3, 3, "Thanks."), (1, 5): (5, 1, None, ""), (2, 0): (0, 1, None, "Hm."),
    }


def test_wrapped_partial_and_foreign_quotations(spark):
    # Made-up messages.
    long = "The blue bicycle stands behind the old barn. Please bring it to the station before noon, or call me."
    rows = [
        (1, 0, "user", long), (1, 1, "user", "Something else entirely, about the weather in spring.\nYes."), (1, 2, "user", "I said yes already."),
        (1, 3, "user", "> The blue bicycle stands\n> behind the old barn. Please\n> bring it to the station\nWrapped."),
        (1, 4, "user", "> Please bring it to the station before noon\nPart."), (1, 5, "user", "> Yes.\nShort."),
        (2, 0, "user", "> Please bring it to the station\n> before noon, or call me.\nForeign."), (2, 1, "user", "自転車は古い納屋の裏にあります。駅まで持ってきてください。"),
        (2, 2, "user", "> 駅まで持ってきて\nはい"),
    ]
    found = reply_threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    got = {(r.conv_id, r.turn): (r.reply_conv, r.reply_to) for r in found if r.reply_to is not None}
    assert got == {(1, 3): (1, 0), (1, 4): (1, 0), (1, 5): (1, 1), (2, 0): (1, 0), (2, 2): (2, 1)}
    assert [(r.thread_conv, r.thread, r.position) for r in found if (r.conv_id, r.turn) == (2, 0)] == [(1, 0, 4)]
