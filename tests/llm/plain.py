"""Plain versions of the operators on lines, phrases and turns, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter, defaultdict

WHITE_SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def deduplicated_lines(documents: list[tuple]) -> dict[int, tuple]:
    """Lines, dropped lines and digest of what is left, for each (ID, text)."""
    def key(line: str) -> str:
        return line.strip(WHITE_SPACE).translate(LOWER)

    holders, found = defaultdict(set), {}
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == doc_id]
        found[doc_id] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return found


def best_phrases(documents: list[tuple], fewest: int = 10, most: int = 2000) -> list[tuple]:
    """Rows of the phrase report over (language, text)."""
    counts, total, rows = defaultdict(Counter), Counter(), []
    for lang, text in documents:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        phrases = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= fewest}
        scored = []
        for phrase, a in phrases.items():
            if any(100 * longer >= 50 * a for other, longer in phrases.items()
                   if len(other) > len(phrase) and phrase in (other[:2], other[1:])):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]],
                                         count[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        rows += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], start=1)]
    return rows


def repaired_conversations(turns: list[tuple]) -> dict[int, tuple]:
    """Rows of the repair report over (conversation, turn, role, text), by searching all edits cheapest first."""
    conversations, found = defaultdict(list), {}
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
        faults, seen = [], set()
        for _, role, text in rows:
            written = text.strip(WHITE_SPACE)
            faults.append("blank" if not written else "duplicate" if (role, text) in seen
                          else "truncated" if written[-1] not in ".!?" else None)
            seen.add((role, text))
        cost, audit, lines = _cheapest([(role, text, fault) for (_, role, text), fault in zip(rows, faults)])
        numbers = {turn for turn, _, _ in rows if turn is not None}
        initials = [role[:1] for _, role, _ in rows]
        found[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(fault) for fault in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


def _cheapest(rows: list[tuple]) -> tuple[int, str, tuple]:
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, row, last, lines = heapq.heappop(queue)
        if row == len(rows) and last in ("", "assistant"):
            return cost, audit, lines
        if (row, last) in done:
            continue
        done.add((row, last))
        expected = "assistant" if last == "user" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", row, expected, (*lines, f"{expected}:")))
        if row == len(rows):
            continue
        role, text, fault = rows[row]
        heapq.heappush(queue, (cost + 2, audit + "D", row + 1, last, lines))
        if fault in ("blank", "duplicate"):
            continue
        kept = cost + 5 * (fault == "truncated")
        heapq.heappush(queue, (kept + 1, audit + "R", row + 1, expected, (*lines, f"{expected}:{text}")))
        if role[:1] == expected[0]:
            heapq.heappush(queue, (kept, audit + "K", row + 1, expected, (*lines, f"{role}:{text}")))
        if role[:1] == "s" and not last:
            heapq.heappush(queue, (kept, audit + "K", row + 1, "system", (*lines, f"{role}:{text}")))
